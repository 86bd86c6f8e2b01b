-- uses: tracked_product_days
SELECT billdate, store, COLUMNS('qty_(.+)') AS "product_\1" FROM tracked_product_days
