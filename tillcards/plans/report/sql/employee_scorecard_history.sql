-- uses: employee_period_history, employee_roster, store_entries, code_texts
-- Division gives NaN for 0/0, which counts as 0, and an infinity for any other division by 0.
WITH ratios AS (
    SELECT *,
           amount / billnumber AS raw_aov,
           amount_mtd / billnumber_mtd AS raw_aov_mtd,
           amount_lmtd / billnumber_lmtd AS raw_aov_lmtd,
           amount / quantity AS raw_asp,
           amount_mtd / quantity_mtd AS raw_asp_mtd,
           amount_lmtd / quantity_lmtd AS raw_asp_lmtd,
           quantity / billnumber AS raw_basketsize,
           quantity_mtd / billnumber_mtd AS raw_basketsize_mtd,
           quantity_lmtd / billnumber_lmtd AS raw_basketsize_lmtd
    FROM employee_period_history
), finite AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'raw%'),
           CASE WHEN isnan(COLUMNS('^raw_(.+)')) THEN 0
                WHEN isfinite(COLUMNS('^raw_(.+)')) THEN COLUMNS('^raw_(.+)')
           END AS "\1"
    FROM ratios
), scored AS (
    SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'aov|asp|basketsize')),
           round_even(COLUMNS('aov.*'), 0)::BIGINT AS "\0",
           round_even(COLUMNS('(asp|basketsize).*') * 100, 0) / 100 + 0.0 AS "\0"
    FROM finite
)
SELECT scored.*, empname, wtspnumber, branch, asms, store_entry
FROM scored
JOIN store_entries USING (store)
LEFT JOIN code_texts ON text = scored.empcode
LEFT JOIN employee_roster AS roster ON roster.empcode = number
