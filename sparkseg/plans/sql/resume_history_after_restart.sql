-- Effective history: per run and epoch the latest-logged row.
WITH d AS (SELECT DISTINCT run_id, epoch, train_loss, val_loss, logged_at FROM run_epochs)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, train_loss, val_loss, logged_at,
       count(*) OVER (PARTITION BY run_id, epoch) > 1 AS resumed
FROM d
QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
