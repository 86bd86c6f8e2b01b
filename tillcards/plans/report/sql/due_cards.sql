-- uses: store_scorecard, employee_claim_history
SELECT 'store' AS kind, store, coalesce(nullif(branch, ''), store::VARCHAR) AS card_key
FROM store_scorecard
UNION
SELECT kind, store, card_key FROM employee_claim_history WHERE report_date = DATE '2024-03-15'
