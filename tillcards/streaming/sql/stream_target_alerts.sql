-- uses: clean_sales, day_targets
SELECT billdate, store, target, loaded_at AS reached_at, running::BIGINT AS amount_at_alert
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY billdate, store ORDER BY loaded_at) AS running
    FROM clean_sales
)
JOIN day_targets USING (billdate, store)
WHERE target > 0 AND running >= target
QUALIFY row_number() OVER (PARTITION BY billdate, store ORDER BY loaded_at) = 1
