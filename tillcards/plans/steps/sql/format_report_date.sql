-- uses: clean_sales
SELECT DISTINCT billdate, strftime(billdate, '%d-%B-%Y') AS store_text,
       strftime(billdate, '%Y-%m-%d') AS employee_text
FROM clean_sales
