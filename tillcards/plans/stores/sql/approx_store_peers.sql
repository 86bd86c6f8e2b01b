-- uses: clean_sales
-- By brute force, which suits only the small tables of a test.
WITH mixes AS (
    SELECT store, sum(gensale) / sum(amount) AS generic, sum(otcsale) / sum(amount) AS otc,
           sum(offersale) / sum(amount) AS offer, sum(newcustsale) / sum(amount) AS newcomer
    FROM clean_sales
    GROUP BY store
    HAVING sum(amount) > 0
)
SELECT own.store, other.store AS peer,
       sqrt((own.generic - other.generic) ** 2 + (own.otc - other.otc) ** 2
            + (own.offer - other.offer) ** 2 + (own.newcomer - other.newcomer) ** 2) AS distance,
       row_number() OVER (PARTITION BY own.store ORDER BY distance, peer)::INTEGER AS place
FROM mixes AS own
JOIN mixes AS other ON other.store <> own.store
QUALIFY place <= 5
