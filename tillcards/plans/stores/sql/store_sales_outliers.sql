-- uses: store_day_sales
WITH usual AS (
    SELECT billdate, store, amount, median(amount::DOUBLE) OVER same_weekday AS usual_amount
    FROM store_day_sales
    WINDOW same_weekday AS (PARTITION BY store, isodow(billdate))
    QUALIFY count(*) OVER same_weekday >= 8
), spreads AS (
    SELECT *,
           median(abs(amount - usual_amount)) OVER (PARTITION BY store, isodow(billdate)) AS spread
    FROM usual
)
SELECT *, (amount - usual_amount) / spread AS score
FROM spreads
WHERE spread > 0 AND abs(amount - usual_amount) > 5 * spread
