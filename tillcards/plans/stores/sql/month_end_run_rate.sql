-- uses: clean_sales, day_targets
WITH stores AS (
    SELECT store, sum(target)::BIGINT AS month_target,
           sum(if(day(billdate) <= 15, target, 0))::BIGINT AS target_to_date,
           coalesce((
               SELECT sum(amount) FROM clean_sales AS s
               WHERE s.store = t.store
                 AND s.billdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
           ), 0)::BIGINT AS amount_to_date,
           count(*) FILTER (day(billdate) > 15 AND target > 0) AS days_left
    FROM day_targets AS t
    WHERE billdate BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
    GROUP BY store
)
SELECT *, greatest(0, month_target - amount_to_date) / nullif(days_left, 0) AS needed_per_day,
       if(target_to_date > 0, amount_to_date::DOUBLE * month_target / target_to_date, NULL)
           AS projected_amount
FROM stores
