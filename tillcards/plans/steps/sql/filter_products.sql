-- uses: clean_products, tracked_codes
SELECT * FROM clean_products JOIN tracked_codes USING (productcode)
