-- uses: company_targets, franchise_targets
SELECT target_date, store, coalesce(franchise, company) AS target,
       if(franchise IS NULL, NULL, company) AS replaced_target,
       CASE WHEN franchise IS NULL THEN 'kept' WHEN company IS NULL THEN 'inserted' ELSE 'updated'
       END AS action
FROM (SELECT target_date, store, max(daytargetmultiplier) AS company
      FROM company_targets GROUP BY ALL)
FULL JOIN (SELECT target_date, store, max(daytargetmultiplier) AS franchise
           FROM franchise_targets GROUP BY ALL) USING (target_date, store)
