SELECT * FROM sales_details WHERE billdate >= DATE '2024-02-01'
