-- uses: store_day_facts, store_managers, report_periods
WITH totals AS (
    SELECT asms, period, count(DISTINCT store) AS stores,
           sum(daytargetmultiplier)::BIGINT AS target,
           sum(COLUMNS(['amount', 'billnumber', 'quantity', 'gensale']))::BIGINT AS "\0"
    FROM store_day_facts
    JOIN report_periods ON billdate BETWEEN first_day AND last_day
    LEFT JOIN store_managers USING (store)
    GROUP BY asms, period
)
SELECT * EXCLUDE (gensale), target - amount AS salesdelta,
       if(amount = 0, 0, 100 * amount / nullif(target, 0)) AS achievement,
       if(amount = 0, 0, amount / nullif(billnumber, 0)) AS aov,
       if(quantity = 0, 0, quantity / nullif(billnumber, 0)) AS basketsize,
       if(gensale = 0, 0, 100 * gensale / nullif(amount, 0)) AS genericcontri
FROM totals
