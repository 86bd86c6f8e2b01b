-- uses: store_card_history, employee_card_history
SELECT *
FROM (
    SELECT report_date, card_key, kind, store, amount, amount_mtd,
           daytargetmultiplier_mtd, otctarget_mtd
    FROM store_card_history
    UNION ALL BY NAME
    SELECT report_date, card_key, kind, store, amount, amount_mtd FROM employee_card_history
)
QUALIFY row_number() OVER (PARTITION BY report_date, card_key ORDER BY kind = 'store') = 1
