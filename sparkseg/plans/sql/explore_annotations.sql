-- Images and distinct covered pixels per ship count, counted pixel by pixel.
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
images AS (
    SELECT image_id,
           count(*) FILTER (WHERE regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS ship_rows,
           count(*) FILTER (WHERE NOT regexp_matches(coalesce(encoded_pixels, ''), '\S')) AS empty_rows,
           count(*) AS n_rows
    FROM ship_masks
    WHERE image_id IS NOT NULL
    GROUP BY image_id
),
area AS (SELECT image_id, count(*) AS area FROM pixels GROUP BY image_id)
SELECT CAST(i.ship_rows AS BIGINT) AS ship_count, CAST(count(*) AS BIGINT) AS images,
       CAST(coalesce(sum(a.area), 0) AS BIGINT) AS pixels
FROM images i LEFT JOIN area a USING (image_id)
GROUP BY i.ship_rows
