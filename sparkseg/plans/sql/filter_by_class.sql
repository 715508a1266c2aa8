-- Images with ships, with their ship row count.
WITH images AS (
    SELECT image_id,
           count(*) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS ship_rows,
           count(*) FILTER (WHERE NOT regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS empty_rows,
           count(*) AS n_rows
    FROM ship_masks
    WHERE image_id IS NOT NULL
    GROUP BY image_id
)
SELECT image_id, ship_rows > 0 AS has_ship, CAST(ship_rows AS BIGINT) AS ship_rows FROM images WHERE ship_rows > 0
