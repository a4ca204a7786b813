-- uses: conversion_attribution, quotation_base
SELECT *, viewed / accounts AS footprint, bound / nullif(viewed, 0) AS conversion_rate,
       bound_0 / nullif(viewed, 0) AS conversion_0, bound_3 / nullif(viewed, 0) AS conversion_3
FROM (SELECT vehicle_age, count(*) AS accounts, count(*) FILTER (viewed) AS viewed,
             count(*) FILTER (account_bound) AS bound, count(*) FILTER (bound_0) AS bound_0,
             count(*) FILTER (bound_3) AS bound_3
      FROM conversion_attribution JOIN quotation_base USING (job_number)
      WHERE which = 'first' GROUP BY vehicle_age)
