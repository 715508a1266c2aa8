-- Every labelled image with every registered model's latest output.
WITH ids AS (SELECT DISTINCT image_id FROM ship_masks WHERE image_id IS NOT NULL),
latest AS (
    SELECT image_id, model_id, arg_max(prediction_id, (scored_at, prediction_id)) AS prediction_id, count(*) AS scorings
    FROM pixel_logits GROUP BY image_id, model_id
)
SELECT i.image_id, m.model_id, l.prediction_id, l.prediction_id IS NOT NULL AS has_prediction,
       CAST(coalesce(l.scorings, 0) AS BIGINT) AS scorings
FROM ids i CROSS JOIN scoring_models m
LEFT JOIN latest l ON l.image_id = i.image_id AND l.model_id = m.model_id
