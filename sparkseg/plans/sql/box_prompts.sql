-- Per image the sorted per-ship boxes and their presence labels.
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
ship_pixels AS (SELECT DISTINCT ship, image_id, unnest(range(lo, hi)) AS p FROM runs),
boxes AS (
    SELECT ship, image_id,
           {'x1': CAST(min(p // 768) AS INTEGER), 'y1': CAST(min(p % 768) AS INTEGER),
            'x2': CAST(max(p // 768) AS INTEGER), 'y2': CAST(max(p % 768) AS INTEGER)} AS box
    FROM ship_pixels GROUP BY ship, image_id
),
per_image AS (SELECT image_id, list_sort(list(box)) AS boxes FROM boxes GROUP BY image_id)
SELECT image_id,
       coalesce(boxes, [{'x1': 0, 'y1': 0, 'x2': 1, 'y2': 1}]) AS boxes,
       CASE WHEN boxes IS NULL THEN [0] ELSE [1 for b in boxes] END AS labels
FROM ids LEFT JOIN per_image USING (image_id)
