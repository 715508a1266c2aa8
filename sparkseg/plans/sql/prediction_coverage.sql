-- Per model: labelled images scored, rows, unusable and unmatched outputs.
WITH ids AS (SELECT DISTINCT image_id FROM ship_masks WHERE image_id IS NOT NULL),
p AS (
    SELECT *, len(logits) <> height * width OR len(list_filter(logits, lambda z: isnan(z))) > 0 AS invalid,
           image_id IN (SELECT image_id FROM ids) AS is_labelled
    FROM pixel_logits
),
pairs AS (SELECT model_id, image_id, count(*) AS n FROM p GROUP BY model_id, image_id),
per_model AS (
    SELECT model_id, count(*) AS rows, count(*) FILTER (WHERE invalid) AS invalid,
           count(*) FILTER (WHERE NOT is_labelled) AS unlabelled,
           count(DISTINCT image_id) FILTER (WHERE is_labelled) AS scored
    FROM p GROUP BY model_id
),
rescored AS (SELECT model_id, count(*) FILTER (WHERE n > 1) AS rescored FROM pairs GROUP BY model_id)
SELECT m.model_id, CAST((SELECT count(*) FROM ids) AS BIGINT) AS labelled,
       CAST(coalesce(pm.scored, 0) AS BIGINT) AS scored, CAST(coalesce(pm.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(pm.invalid, 0) AS BIGINT) AS invalid, CAST(coalesce(pm.unlabelled, 0) AS BIGINT) AS unlabelled,
       CAST(coalesce(r.rescored, 0) AS BIGINT) AS rescored
FROM scoring_models m LEFT JOIN per_model pm USING (model_id) LEFT JOIN rescored r USING (model_id)
