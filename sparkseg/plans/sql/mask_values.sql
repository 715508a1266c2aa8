-- Distinct values of the thresholded masks with their cell counts.
WITH v AS (SELECT CASE WHEN z > 0 AND NOT isnan(z) THEN 1 ELSE 0 END AS value FROM (SELECT unnest(logits) AS z FROM pixel_logits))
SELECT CAST(value AS TINYINT) AS value, CAST(count(*) AS BIGINT) AS cells FROM v GROUP BY value
