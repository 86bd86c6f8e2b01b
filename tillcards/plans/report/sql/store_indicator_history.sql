-- uses: store_period_history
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
           quantity_lmtd / billnumber_lmtd AS raw_basketsize_lmtd,
           amount / daytargetmultiplier * 100 AS raw_achievement,
           amount_mtd / daytargetmultiplier_mtd * 100 AS raw_achievement_mtd,
           amount_lmtd / daytargetmultiplier_lmtd * 100 AS raw_achievement_lmtd,
           newcustsale / amount * 100 AS raw_newcustcontri,
           newcustsale_mtd / amount_mtd * 100 AS raw_newcustcontri_mtd,
           newcustsale_lmtd / amount_lmtd * 100 AS raw_newcustcontri_lmtd,
           offersale / amount * 100 AS raw_offercontri,
           offersale_mtd / amount_mtd * 100 AS raw_offercontri_mtd,
           offersale_lmtd / amount_lmtd * 100 AS raw_offercontri_lmtd,
           otcsale / amount * 100 AS raw_otccontri,
           otcsale_mtd / amount_mtd * 100 AS raw_otccontri_mtd,
           otcsale_lmtd / amount_lmtd * 100 AS raw_otccontri_lmtd,
           gensale / amount * 100 AS raw_genericcontri,
           gensale_mtd / amount_mtd * 100 AS raw_genericcontri_mtd,
           gensale_lmtd / amount_lmtd * 100 AS raw_genericcontri_lmtd
    FROM store_period_history
), finite AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'raw%'),
           CASE WHEN isnan(COLUMNS('^raw_(.+)')) THEN 0
                WHEN isfinite(COLUMNS('^raw_(.+)')) THEN COLUMNS('^raw_(.+)')
           END AS "\1"
    FROM ratios
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'aov|asp|basketsize|achievement|contri')),
       trunc(aov)::BIGINT AS aov,
       round_even(aov_mtd, 0)::BIGINT AS aov_mtd,
       round_even(aov_lmtd, 0)::BIGINT AS aov_lmtd,
       round_even(COLUMNS('.*(asp|basketsize|achievement|contri).*') * 100, 0) / 100 + 0.0 AS "\0",
       daytargetmultiplier - amount AS salesdelta,
       daytargetmultiplier_mtd - amount_mtd AS salesdelta_mtd,
       daytargetmultiplier_lmtd - amount_lmtd AS salesdelta_lmtd
FROM finite
