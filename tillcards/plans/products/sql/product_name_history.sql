-- uses: clean_products
SELECT productcode, productname, min(billdate) AS first_date, max(billdate) AS last_date,
       count(*) AS row_count, count(DISTINCT store) AS stores,
       row_number() OVER (PARTITION BY productcode ORDER BY count(*) DESC, productname) = 1
           AS is_main
FROM clean_products
WHERE productname IS NOT NULL
GROUP BY productcode, productname
QUALIFY count(*) OVER (PARTITION BY productcode) > 1
