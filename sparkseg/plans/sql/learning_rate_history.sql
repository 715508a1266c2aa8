-- Per run and epoch, the learning rate: halved after four epochs in a row without a loss 0.0001 below the best.
WITH RECURSIVE effective AS (
    SELECT DISTINCT run_id, epoch, val_loss, logged_at FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
numbered AS (
    SELECT run_id, epoch, CASE WHEN NOT isnan(val_loss) THEN val_loss END AS loss,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS n
    FROM effective
),
followed AS (
    -- best and waited are those after the epoch, before a reduction sets waited back
    SELECT run_id, epoch, n, CAST(0.003 AS DOUBLE) AS rate, loss AS best, CASE WHEN loss IS NULL THEN 1 ELSE 0 END AS waited
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT e.run_id, e.epoch, e.n,
           CASE WHEN f.waited = 4 THEN f.rate / 2 ELSE f.rate END,
           CASE WHEN f.best IS NULL OR e.loss < f.best - 0.0001 THEN e.loss ELSE f.best END,
           CASE WHEN e.loss IS NOT NULL AND (f.best IS NULL OR e.loss < f.best - 0.0001) THEN 0 ELSE f.waited % 4 + 1 END
    FROM followed f JOIN numbered e ON e.run_id IS NOT DISTINCT FROM f.run_id AND e.n = f.n + 1
)
SELECT run_id, epoch, rate AS learning_rate, waited = 4 AS reduced FROM followed
