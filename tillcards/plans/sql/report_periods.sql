-- The periods of the default report date.
SELECT *
FROM (VALUES
    ('day', DATE '2024-03-15', DATE '2024-03-15'),
    ('mtd', DATE '2024-03-01', DATE '2024-03-15'),
    ('lmtd', DATE '2024-02-01', DATE '2024-02-15')
) AS periods(period, first_day, last_day)
