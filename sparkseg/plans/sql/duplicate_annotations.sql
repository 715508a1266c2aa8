-- Label rows occurring more than once.
SELECT image_id, encoded_pixels, CAST(count(*) AS BIGINT) AS copies
FROM ship_masks GROUP BY image_id, encoded_pixels HAVING count(*) > 1
