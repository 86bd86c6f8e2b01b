-- uses: store_day_facts, store_managers, report_periods
WITH scores AS (
    SELECT store, period,
           round_even(sum(amount) / sum(daytargetmultiplier) * 100 * 100, 0) / 100 + 0.0 AS score
    FROM store_day_facts
    JOIN report_periods ON billdate BETWEEN first_day AND last_day
    GROUP BY store, period
    HAVING sum(daytargetmultiplier) > 0
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY period ORDER BY score DESC) AS chain_rank,
           rank() OVER (PARTITION BY period, asms ORDER BY score DESC) AS manager_rank
    FROM scores
    LEFT JOIN store_managers USING (store)
)
SELECT mtd.store, mtd.asms, mtd.score AS achievement_mtd, mtd.chain_rank, mtd.manager_rank,
       lmtd.chain_rank AS chain_rank_lmtd
FROM ranked AS mtd
LEFT JOIN ranked AS lmtd ON lmtd.store = mtd.store AND lmtd.period = 'lmtd'
WHERE mtd.period = 'mtd'
