-- Mean cell cross-entropy from logits per scoring.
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
labelled AS (
    SELECT DISTINCT image_id FROM ship_masks WHERE image_id IS NOT NULL
),
scored AS (
    SELECT prediction_id, image_id, model_id, scored_at, height, width, logits, score
    FROM pixel_logits
    WHERE len(logits) = height * width
      AND len(list_filter(logits, lambda z: isnan(z))) = 0
      AND image_id IN (SELECT image_id FROM labelled)
),
cells AS (
    SELECT prediction_id, image_id, model_id, i,
           CAST(logits[i + 1] AS DOUBLE) AS z,
           ((2 * (i % width) + 1) * 768 // (2 * width)) * 768 + ((2 * (i // width) + 1) * 768 // (2 * height)) AS pos
    FROM (SELECT *, unnest(range(0, height * width)) AS i FROM scored)
),
truth AS (
    SELECT c.prediction_id, c.model_id, c.image_id, c.z,
           CASE WHEN px.p IS NULL THEN 0 ELSE 1 END AS t,
           CASE WHEN c.z > 0 THEN 1 ELSE 0 END AS pr
    FROM cells c LEFT JOIN pixels px ON px.image_id = c.image_id AND px.p = c.pos
),
cell_loss AS (
    SELECT *, greatest(z, 0) - z * t + ln(1 + exp(-abs(z))) AS bce FROM truth
),
counts AS (
    SELECT prediction_id, model_id, image_id,
           CAST(sum(t * pr) AS BIGINT) AS tp, CAST(sum((1 - t) * pr) AS BIGINT) AS fp,
           CAST(sum(t * (1 - pr)) AS BIGINT) AS fn, CAST(sum((1 - t) * (1 - pr)) AS BIGINT) AS tn,
           avg(bce) AS bce,
           avg(CASE WHEN t = 1 THEN 0.25 ELSE 0.75 END * pow(1 - exp(-bce), 2) * bce) AS focal
    FROM cell_loss
    GROUP BY prediction_id, model_id, image_id
)
SELECT prediction_id, bce AS loss FROM counts
