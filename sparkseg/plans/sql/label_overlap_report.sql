-- Images with pixels under more than one ship, counted pixel by pixel.
WITH ship AS (
    SELECT row_number() OVER () AS ship, * FROM (
    SELECT DISTINCT image_id, regexp_extract_all(encoded_pixels, '\S+') AS toks
    FROM ship_masks
    WHERE image_id IS NOT NULL AND regexp_matches(coalesce(encoded_pixels, ''), '\S'))
),
pairs AS (
    SELECT ship, image_id,
           coalesce(TRY_CAST(toks[2 * i + 1] AS HUGEINT), CASE WHEN toks[2 * i + 1] LIKE '-%' THEN -1 ELSE 999999999999 END) AS s,
           coalesce(TRY_CAST(toks[2 * i + 2] AS HUGEINT), CASE WHEN toks[2 * i + 2] LIKE '-%' THEN -1 ELSE 999999999999 END) AS l
    FROM (SELECT *, unnest(range(0, len(toks) // 2)) AS i FROM ship
          WHERE len(list_filter(toks, lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) = 0)
),
pixels AS (
    SELECT DISTINCT ship, image_id, unnest(range(CAST(s - 1 AS BIGINT), CAST(least(s - 1 + l, 589824) AS BIGINT))) AS p
    FROM pairs
    WHERE s >= 1 AND l >= 1 AND s - 1 < 589824
),
depths AS (SELECT image_id, p, count(*) AS depth FROM pixels GROUP BY image_id, p),
ships AS (SELECT image_id, count(DISTINCT ship) AS ships FROM pixels GROUP BY image_id)
SELECT image_id, any_value(ships) AS ships, count(*) AS pixels,
       count(*) FILTER (WHERE depth > 1) AS overlap_pixels, max(depth) AS max_ships
FROM depths JOIN ships USING (image_id)
GROUP BY image_id
HAVING max(depth) > 1
