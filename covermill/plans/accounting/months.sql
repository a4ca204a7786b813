-- The standard accounting calendar.
SELECT strftime(day, '%Y-%m') AS accounting_period,
       day::DATE AS month_begin,
       (day + INTERVAL 1 MONTH)::DATE AS month_stop
FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS days(day)
