-- uses: store_day_sales
WITH months AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, count(*) AS trading_days,
           sum(COLUMNS(* EXCLUDE (billdate, store)))::BIGINT AS "\0"
    FROM store_day_sales
    GROUP BY store, month_start
), previous AS (
    SELECT store, last_day(month_start) + 1 AS month_start, amount AS previous_amount FROM months
)
SELECT store, month_start, trading_days, amount, billnumber, quantity,
       if(amount = 0, 0, amount / nullif(billnumber, 0)) AS aov,
       if(amount = 0, 0, amount / nullif(quantity, 0)) AS asp,
       if(gensale = 0, 0, 100 * gensale / nullif(amount, 0)) AS genericcontri,
       if(offersale = 0, 0, 100 * offersale / nullif(amount, 0)) AS offercontri,
       if(otcsale = 0, 0, 100 * otcsale / nullif(amount, 0)) AS otccontri,
       if(newcustsale = 0, 0, 100 * newcustsale / nullif(amount, 0)) AS newcustcontri,
       previous_amount,
       if(previous_amount > 0, 100 * (amount - previous_amount) / previous_amount, NULL) AS growth
FROM months
LEFT JOIN previous USING (store, month_start)
