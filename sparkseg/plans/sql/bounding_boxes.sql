-- Inclusive box of each image's whole mask; [0,0,1,1] and is_empty when it has none.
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
ids AS (SELECT DISTINCT image_id FROM ship_masks WHERE image_id IS NOT NULL),
b AS (SELECT image_id, min(p // 768) AS x1, min(p % 768) AS y1, max(p // 768) AS x2, max(p % 768) AS y2 FROM pixels GROUP BY image_id)
SELECT image_id,
       CAST(coalesce(x1, 0) AS INTEGER) AS x1, CAST(coalesce(y1, 0) AS INTEGER) AS y1,
       CAST(coalesce(x2, 1) AS INTEGER) AS x2, CAST(coalesce(y2, 1) AS INTEGER) AS y2,
       x1 IS NULL AS is_empty
FROM ids LEFT JOIN b USING (image_id)
