-- uses: store_day_facts, report_calendar
-- Every fact row with its store's period totals as of its date.
WITH summed AS (
    SELECT * EXCLUDE (feed, hdtarget, generictarget) FROM store_day_facts
), dates AS (
    SELECT report_date, mtd_start, lmtd_start, lmtd_end FROM report_calendar
), spans AS (
    SELECT report_date, summed.* EXCLUDE (billdate),
           billdate >= mtd_start AS in_mtd, billdate <= lmtd_end AS in_lmtd
    FROM dates
    JOIN summed ON billdate BETWEEN lmtd_start AND report_date
), totals AS (
    SELECT report_date, store,
           sum(if(in_mtd, COLUMNS(* EXCLUDE (report_date, store, in_mtd, in_lmtd)), 0))
               AS "\0_mtd",
           sum(if(in_lmtd, COLUMNS(* EXCLUDE (report_date, store, in_mtd, in_lmtd)), 0))
               AS "\0_lmtd"
    FROM spans
    GROUP BY report_date, store
), joined AS (
    SELECT totals.*, f.* EXCLUDE (billdate, store, feed)
    FROM store_day_facts AS f
    JOIN totals ON totals.report_date = f.billdate AND totals.store = f.store
)
SELECT report_date, store, trunc(COLUMNS(* EXCLUDE (report_date, store)))::BIGINT AS "\0"
FROM joined
