-- uses: company_targets, franchise_targets
SELECT target_date AS billdate, store, max(daytargetmultiplier) AS target
FROM (SELECT * FROM company_targets UNION ALL BY NAME SELECT * FROM franchise_targets)
GROUP BY ALL
