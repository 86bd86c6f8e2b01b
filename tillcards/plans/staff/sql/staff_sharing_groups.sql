-- uses: clean_sales, staff_sales
WITH RECURSIVE visits AS (
    SELECT DISTINCT empcode, date_trunc('month', billdate) AS month, store FROM staff_sales
), links AS (
    SELECT DISTINCT here.store, there.store AS other
    FROM visits AS here
    JOIN visits AS there USING (empcode, month)
    WHERE here.store <> there.store
), reach AS (
    SELECT DISTINCT store, store AS origin FROM clean_sales
    UNION
    SELECT other, origin FROM reach JOIN links USING (store)
)
SELECT store, min(origin) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.store = reach.store) AS linked_stores
FROM reach
GROUP BY store
