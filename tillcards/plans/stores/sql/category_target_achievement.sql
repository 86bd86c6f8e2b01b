-- uses: store_day_facts
WITH months AS (
    SELECT store, date_trunc('month', billdate)::DATE AS month_start, category,
           trunc(sum(planned))::BIGINT AS target, sum(sold)::BIGINT AS amount
    FROM (
        SELECT store, billdate, 'offer' AS category, offertarget AS planned, offersale AS sold
        FROM store_day_facts
        UNION ALL SELECT store, billdate, 'otc', otctarget, otcsale FROM store_day_facts
        UNION ALL SELECT store, billdate, 'generic', generictarget, gensale FROM store_day_facts
    )
    GROUP BY ALL
)
SELECT *, target - amount AS shortfall, if(target > 0, 100 * amount / target, NULL) AS achievement
FROM months
