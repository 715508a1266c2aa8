-- Scene files directly in the scene folder whose names end in .jpg.
WITH f AS (SELECT path, length, substr(path, length('file:/data/harbour-scenes/train/') + 1) AS name FROM scene_files
           WHERE starts_with(path, 'file:/data/harbour-scenes/train/'))
SELECT path, name AS image_id, length FROM f WHERE name NOT LIKE '%/%' AND ends_with(name, '.jpg')
