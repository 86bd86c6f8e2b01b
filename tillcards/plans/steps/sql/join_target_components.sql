-- uses: company_targets, category_targets
SELECT * FROM company_targets LEFT JOIN category_targets USING (target_date, store)
