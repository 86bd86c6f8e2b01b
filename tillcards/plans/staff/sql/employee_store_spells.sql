-- uses: staff_sales
WITH homes AS (
    SELECT empcode, date_trunc('week', billdate)::DATE AS week, store
    FROM staff_sales
    GROUP BY empcode, week, store
    QUALIFY row_number() OVER (PARTITION BY empcode, week ORDER BY count(*) DESC, store) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY empcode ORDER BY week)
              - row_number() OVER (PARTITION BY empcode, store ORDER BY week) AS run
    FROM homes
), spells AS (
    SELECT empcode, store, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks_worked
    FROM runs
    GROUP BY empcode, store, run
)
SELECT *, (row_number() OVER career)::INTEGER AS spell_no, lag(store) OVER career AS previous_store
FROM spells
WINDOW career AS (PARTITION BY empcode ORDER BY first_week)
