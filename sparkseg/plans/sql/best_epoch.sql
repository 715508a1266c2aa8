-- Per run, the effective epoch with the lowest valid validation loss, earliest on a tie.
WITH effective AS (
    SELECT DISTINCT run_id, epoch, train_loss, val_loss, logged_at FROM run_epochs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
marked AS (
    SELECT *, val_loss IS NOT NULL AND NOT isnan(val_loss) AS valid,
           min(CASE WHEN val_loss IS NOT NULL AND NOT isnan(val_loss) THEN val_loss END)
               OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_best
    FROM effective
),
improving AS (
    SELECT *, valid AND (earlier_best IS NULL OR val_loss < earlier_best) AS improves FROM marked
),
counted AS (
    SELECT *, max(CASE WHEN improves THEN epoch END)
               OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING) AS last_improvement
    FROM improving
),
stops AS (
    SELECT c.run_id, c.epoch AS stop_epoch, c.last_improvement, i.val_loss AS best_val_loss
    FROM counted c JOIN improving i ON i.run_id = c.run_id AND i.epoch = c.last_improvement
    WHERE c.epoch - c.last_improvement >= 10
    QUALIFY row_number() OVER (PARTITION BY c.run_id ORDER BY c.epoch) = 1
)
SELECT run_id, CAST(epoch AS INTEGER) AS best_epoch, val_loss, train_loss
FROM marked WHERE valid
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) = 1
