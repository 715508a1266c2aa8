-- Each image's RLE list packed with '|||' and split back.
WITH m AS (
    SELECT image_id,
           coalesce(list_sort(list(encoded_pixels) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S'))), []::VARCHAR[]) AS rles
    FROM ship_masks WHERE image_id IS NOT NULL GROUP BY image_id
),
p AS (SELECT image_id, array_to_string(rles, '|||') AS packed FROM m)
SELECT image_id, packed, CASE WHEN packed = '' THEN []::VARCHAR[] ELSE string_split(packed, '|||') END AS unpacked FROM p
