-- File path of every labelled image under the scene folder.
SELECT DISTINCT image_id, 'file:/data/harbour-scenes/train/' || image_id AS path
FROM ship_masks WHERE image_id IS NOT NULL
