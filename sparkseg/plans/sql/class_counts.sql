-- Labelled images in all, with ships and without.
WITH images AS (
    SELECT image_id,
           count(*) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS ship_rows,
           count(*) FILTER (WHERE NOT regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS empty_rows,
           count(*) AS n_rows
    FROM ship_masks
    WHERE image_id IS NOT NULL
    GROUP BY image_id
)
SELECT CAST(count(*) AS BIGINT) AS images,
       CAST(count(*) FILTER (WHERE ship_rows > 0) AS BIGINT) AS with_ships,
       CAST(count(*) FILTER (WHERE ship_rows = 0) AS BIGINT) AS without_ships
FROM images
