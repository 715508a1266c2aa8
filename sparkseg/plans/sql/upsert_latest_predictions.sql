-- The newest scoring of each image by each model.
SELECT image_id, model_id, prediction_id, scored_at, height, width, score
FROM pixel_logits
QUALIFY row_number() OVER (PARTITION BY image_id, model_id ORDER BY scored_at DESC, prediction_id DESC) = 1
