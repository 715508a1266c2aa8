-- Status of every output grid against its size and the model registry.
SELECT p.prediction_id, CAST(p.height * p.width AS INTEGER) AS expected, CAST(len(p.logits) AS INTEGER) AS actual,
       CASE WHEN m.model_id IS NULL THEN 'unknown_model'
            WHEN p.height <> m.output_height OR p.width <> m.output_width THEN 'wrong_grid'
            WHEN len(p.logits) < p.height * p.width THEN 'short'
            WHEN len(p.logits) > p.height * p.width THEN 'long'
            WHEN len(list_filter(p.logits, lambda z: isnan(z))) > 0 THEN 'nan'
            ELSE 'ok' END AS status
FROM pixel_logits p LEFT JOIN scoring_models m USING (model_id)
