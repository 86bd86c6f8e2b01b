-- uses: store_day_sales, day_targets
-- Odd steps scale each date and even steps each store, so 40 steps are 20 sweeps.
WITH RECURSIVE usual AS (
    SELECT store, isodow(billdate) AS weekday, avg(amount) AS amount
    FROM store_day_sales
    WHERE billdate <= DATE '2024-03-31'
    GROUP BY ALL
), fitting AS (
    SELECT t.store, billdate, target, greatest(coalesce(amount, 1), 1) AS value, 0 AS step
    FROM day_targets AS t
    LEFT JOIN usual ON usual.store = t.store AND weekday = isodow(billdate)
    WHERE billdate BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' AND target > 0
    UNION ALL
    SELECT store, billdate, target, value * sum(target) OVER line / sum(value) OVER line, step + 1
    FROM fitting
    WHERE step < 40
    WINDOW line AS (PARTITION BY if(step % 2 = 0, day(billdate), store))
)
SELECT store, billdate AS target_date, target, value AS phased_target FROM fitting WHERE step = 40
