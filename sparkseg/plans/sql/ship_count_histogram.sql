-- Images per ship count, most frequent first.
WITH images AS (
    SELECT image_id,
           count(*) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS ship_rows,
           count(*) FILTER (WHERE NOT regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS empty_rows,
           count(*) AS n_rows
    FROM ship_masks
    WHERE image_id IS NOT NULL
    GROUP BY image_id
),
hist AS (SELECT CAST(ship_rows AS BIGINT) AS ship_count, CAST(count(*) AS BIGINT) AS images FROM images GROUP BY 1)
SELECT ship_count, images, CAST(row_number() OVER (ORDER BY images DESC, ship_count) AS INTEGER) AS position FROM hist
