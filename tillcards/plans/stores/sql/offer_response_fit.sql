-- uses: store_day_sales
WITH centred AS (
    SELECT store,
           100 * offerqty / quantity - avg(100 * offerqty / quantity) OVER same_weekday AS x,
           billnumber - avg(billnumber) OVER same_weekday AS y
    FROM store_day_sales
    WHERE quantity > 0
    WINDOW same_weekday AS (PARTITION BY store, isodow(billdate))
)
SELECT store, count(*) AS days_used,
       if(sum(x * x) < 1e-9, NULL, regr_slope(y, x)) AS slope,
       if(sum(x * x) < 1e-9 OR sum(y * y) < 1e-9, NULL, regr_r2(y, x)) AS r_squared
FROM centred
GROUP BY store
HAVING count(*) >= 28
