-- uses: clean_sales
SELECT billdate, store,
       sum(if(late, 0, amount))::BIGINT AS reported_amount, sum(amount)::BIGINT AS final_amount,
       count(*) FILTER (late) AS late_rows,
       max(loaded_at::DATE - billdate)::INTEGER AS max_delay_days,
       reported_amount <= 0 AND final_amount > 0 AS card_missed
FROM (SELECT *, loaded_at >= billdate + INTERVAL 30 HOUR AS late FROM clean_sales)
GROUP BY billdate, store
HAVING late_rows > 0
