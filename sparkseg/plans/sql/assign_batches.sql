-- Images in id order, numbered into batches of 32.
WITH ids AS (SELECT DISTINCT image_id FROM ship_masks WHERE image_id IS NOT NULL),
r AS (SELECT image_id, row_number() OVER (ORDER BY image_id) AS rk FROM ids)
SELECT image_id, CAST((rk - 1) // 32 AS BIGINT) AS batch_id, CAST((rk - 1) % 32 AS INTEGER) AS batch_pos FROM r
