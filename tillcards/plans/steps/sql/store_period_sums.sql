-- uses: store_day_facts, report_periods
SELECT store, period,
       sum(COLUMNS('^(offertarget|otctarget|qty_.+)$')) AS "\0",
       sum(COLUMNS('^(daytargetmultiplier|amount|billnumber|quantity|.+qty|.+sale|newcustbill)$'))
           ::BIGINT AS "\0"
FROM store_day_facts
JOIN report_periods ON billdate BETWEEN first_day AND last_day
GROUP BY store, period
