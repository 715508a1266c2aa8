-- Contents held under several paths, with the copies of each image id.
WITH held AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS image_id, content FROM scene_files),
contents AS (SELECT content, min(path) AS first_path, count(*) AS files FROM held GROUP BY content HAVING count(*) > 1)
SELECT first_path, image_id, CAST(octet_length(content) AS BIGINT) AS bytes, any_value(files) AS files, count(*) AS copies
FROM held JOIN contents USING (content)
GROUP BY first_path, image_id, content
