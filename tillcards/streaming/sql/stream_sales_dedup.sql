SELECT DISTINCT * EXCLUDE (loaded_at) FROM sales_details
