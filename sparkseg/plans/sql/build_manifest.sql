-- One row per labelled image: ship RLEs sorted by code point, and whether it has a ship.
SELECT image_id,
       coalesce(list_sort(list(encoded_pixels) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S'))), []::VARCHAR[]) AS rles,
       count(*) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S')) > 0 AS has_ship
FROM ship_masks
WHERE image_id IS NOT NULL
GROUP BY image_id
