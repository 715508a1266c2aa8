-- Every label row with whether its RLE holds at least one token.
SELECT image_id, encoded_pixels, regexp_matches(coalesce(encoded_pixels, ''), '\S') AS has_ship
FROM ship_masks
