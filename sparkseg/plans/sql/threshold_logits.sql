-- 1 where a logit is strictly positive, NaN giving 0.
SELECT prediction_id,
       [CAST(CASE WHEN z > 0 AND NOT isnan(z) THEN 1 ELSE 0 END AS TINYINT) for z in logits] AS mask,
       CAST(len(list_filter(logits, lambda z: z > 0 AND NOT isnan(z))) AS INTEGER) AS foreground
FROM pixel_logits
