-- Every label row as 1 for a ship row and 0 for an empty row.
SELECT image_id, CAST(CASE WHEN regexp_matches(coalesce(encoded_pixels, ''), '\S') THEN 1 ELSE 0 END AS INTEGER) AS ship_count
FROM ship_masks
