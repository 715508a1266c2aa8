-- Nearest-neighbour 768 to 256: target (x, y) reads source (3x+1, 3y+1).
WITH ship AS (
    SELECT row_number() OVER () AS ship, image_id, encoded_pixels,
           regexp_extract_all(encoded_pixels, '\S+') AS toks
    FROM ship_masks
    WHERE image_id IS NOT NULL AND regexp_matches(coalesce(encoded_pixels, ''), '\S')
),
pairs AS (
    SELECT ship, image_id,
           coalesce(TRY_CAST(toks[2 * i + 1] AS HUGEINT), CASE WHEN toks[2 * i + 1] LIKE '-%' THEN -1 ELSE 999999999999 END) AS s,
           coalesce(TRY_CAST(toks[2 * i + 2] AS HUGEINT), CASE WHEN toks[2 * i + 2] LIKE '-%' THEN -1 ELSE 999999999999 END) AS l
    FROM (SELECT *, unnest(range(0, len(toks) // 2)) AS i FROM ship
          WHERE len(list_filter(toks, lambda t: NOT regexp_full_match(t, '-?[0-9]+'))) = 0)
),
runs AS (
    SELECT ship, image_id, CAST(s - 1 AS BIGINT) AS lo, CAST(least(s - 1 + l, 589824) AS BIGINT) AS hi
    FROM pairs
    WHERE s >= 1 AND l >= 1 AND s - 1 < 589824
),
pixels AS (
    SELECT DISTINCT image_id, unnest(range(lo, hi)) AS p FROM runs
),
target AS (
    SELECT image_id, ((p // 768 - 1) // 3) * 256 + ((p % 768 - 1) // 3) AS q
    FROM pixels WHERE (p // 768) % 3 = 1 AND (p % 768) % 3 = 1
),
g AS (SELECT image_id, q, q - row_number() OVER (PARTITION BY image_id ORDER BY q) AS grp FROM target)
SELECT image_id, CAST(min(q) AS BIGINT) AS lo, CAST(max(q) + 1 AS BIGINT) AS hi FROM g GROUP BY image_id, grp
