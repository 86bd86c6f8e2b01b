-- uses: clean_sales, report_periods
WITH totals AS (
    SELECT store, period, sum(amount) AS amount, sum(billnumber) AS bills, sum(quantity) AS units
    FROM clean_sales
    JOIN report_periods ON billdate BETWEEN first_day AND last_day
    GROUP BY store, period
    HAVING bills > 0 AND units > 0
)
SELECT store, mtd.amount::BIGINT AS amount_mtd, lmtd.amount::BIGINT AS amount_lmtd,
       (mtd.bills - lmtd.bills) * lmtd.amount / lmtd.bills AS bills_effect,
       (mtd.units * lmtd.bills - lmtd.units * mtd.bills) * lmtd.amount / (lmtd.units * lmtd.bills)
           AS basket_effect,
       (mtd.amount * lmtd.units - lmtd.amount * mtd.units) / lmtd.units AS price_effect
FROM totals AS mtd
JOIN totals AS lmtd USING (store)
WHERE mtd.period = 'mtd' AND lmtd.period = 'lmtd'
