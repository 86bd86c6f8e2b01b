-- uses: employee_scorecard
SELECT row_number() OVER (ORDER BY store, empcode, branch NULLS FIRST)::INTEGER AS row_no,
       store, empcode, empname, branch, amount, amount_mtd, amount_lmtd
FROM employee_scorecard
QUALIFY row_no <= 5
