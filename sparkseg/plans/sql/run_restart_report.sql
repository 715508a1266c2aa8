-- Runs that were stopped and resumed.
WITH d AS (SELECT DISTINCT run_id, epoch, train_loss, val_loss, logged_at FROM run_epochs),
o AS (SELECT *, epoch <= lag(epoch) OVER (PARTITION BY run_id ORDER BY logged_at) AS restart FROM d),
relog AS (
    SELECT run_id, count(*) AS relogged FROM (SELECT run_id, epoch FROM d GROUP BY run_id, epoch HAVING count(DISTINCT logged_at) > 1) GROUP BY run_id
)
SELECT o.run_id, CAST(count(*) FILTER (WHERE restart) AS BIGINT) AS restarts,
       CAST(coalesce(any_value(r.relogged), 0) AS BIGINT) AS relogged_epochs,
       min(logged_at) FILTER (WHERE restart) AS first_restart_at
FROM o LEFT JOIN relog r USING (run_id)
GROUP BY o.run_id
HAVING count(*) FILTER (WHERE restart) > 0
