-- Profile of the label file.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT image_id) AS BIGINT) AS images,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS BIGINT) AS empty_rows,
       CAST(count(*) FILTER (WHERE image_id IS NULL) AS BIGINT) AS null_ids,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT image_id, encoded_pixels FROM ship_masks)) AS distinct_rows
FROM ship_masks
