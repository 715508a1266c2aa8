-- Ship RLE lists and row counts of the looked-up images.
SELECT image_id,
       coalesce(list_sort(list(encoded_pixels) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S'))), []::VARCHAR[]) AS rles,
       CAST(count(*) AS BIGINT) AS rows
FROM ship_masks
WHERE image_id IN ('4ca7b3f57.jpg', 'no-such-scene.jpg')
GROUP BY image_id
