-- uses: conversion_lag_model
WITH aged AS (
    SELECT job_number, bound, (DATE '2023-06-20' - quote_day)::INT AS age_days,
           exp(intercept + coef_not_yet_bought * not_yet_bought::INT
               + coef_anonymous * anonymous::INT) AS expected_days
    FROM quote_facts, conversion_lag_model
    WHERE outcome = 'bound' AND (age_days IS NULL OR age_days >= 0)
), tails AS (
    SELECT *, list_sum([exp(k * ln(expected_days) - expected_days - lgamma(k + 1))
                        FOR k IN range(age_days + 1, age_days + 3 * expected_days::INT + 100)])
                            AS tail
    FROM (SELECT DISTINCT age_days, expected_days FROM aged)
)
SELECT job_number, age_days, expected_days, if(NOT bound AND tail >= 1e-9, tail, 0) AS probability
FROM aged LEFT JOIN tails USING (age_days, expected_days)
