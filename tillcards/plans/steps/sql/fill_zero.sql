-- uses: union_targets
SELECT target_date, store, feed, daytargetmultiplier, coalesce(COLUMNS('.+target$'), 0) AS "\0"
FROM union_targets
