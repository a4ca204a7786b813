-- uses: conversion_attribution
WITH cohorts AS (
    SELECT which, quote_day, count(*) AS accounts, count(*) FILTER (viewed) AS shown,
           count(*) FILTER (account_bound) AS b, count(*) FILTER (bound_0) AS b0,
           count(*) FILTER (bound_3) AS b3
    FROM conversion_attribution WHERE quote_day IS NOT NULL GROUP BY ALL
)
SELECT f.quote_day, f.accounts, f.shown AS viewed, f.b AS bound, f.b0 AS bound_0, f.b3 AS bound_3,
       f.shown / f.accounts AS footprint_first, f.b / nullif(f.shown, 0) AS conversion_first,
       f.b0 / nullif(f.shown, 0) AS conversion_first_0,
       f.b3 / nullif(f.shown, 0) AS conversion_first_3,
       l.shown / l.accounts AS footprint_last, l.b / nullif(l.shown, 0) AS conversion_last
FROM cohorts AS f LEFT JOIN cohorts AS l ON l.quote_day = f.quote_day AND l.which = 'last'
WHERE f.which = 'first'
