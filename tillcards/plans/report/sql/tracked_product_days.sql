-- uses: clean_products, tracked_codes
SELECT billdate, store,
       coalesce(sum(quantity) FILTER (productcode = 19233), 0) AS qty_19233,
       coalesce(sum(quantity) FILTER (productcode = 19343), 0) AS qty_19343,
       coalesce(sum(quantity) FILTER (productcode = 19344), 0) AS qty_19344,
       coalesce(sum(quantity) FILTER (productcode = 19345), 0) AS qty_19345,
       coalesce(sum(quantity) FILTER (productcode = 19346), 0) AS qty_19346
FROM clean_products
JOIN tracked_codes USING (productcode)
GROUP BY billdate, store
