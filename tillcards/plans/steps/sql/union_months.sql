SELECT * FROM offer_otc_sale WHERE billdate LIKE '2024-02%'
UNION ALL
SELECT * FROM offer_otc_sale WHERE billdate LIKE '2024-03%'
