-- uses: clean_products
WITH products AS (
    SELECT productcode, sum(quantity) AS quantity, count(DISTINCT store) AS stores
    FROM clean_products
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(quantity) OVER best_first AS so_far,
           sum(quantity) OVER () AS total
    FROM products
    WHERE quantity > 0
    WINDOW best_first AS (ORDER BY quantity DESC, productcode)
)
SELECT productcode, place, quantity, stores, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - quantity) < 80 * total THEN 'A'
            WHEN 100 * (so_far - quantity) < 95 * total THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
