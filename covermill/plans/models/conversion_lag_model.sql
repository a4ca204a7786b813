-- uses: prospect_lags
-- Coordinate descent: a step fits the intercept exactly, or improves one of the two slopes.
WITH RECURSIVE training AS (
    SELECT outcome, not_yet_bought::INT AS x1, anonymous::INT AS x2, lag_days AS y, count(*) AS n
    FROM prospect_lags, (VALUES ('bound'), ('lead')) AS outcomes(outcome)
    WHERE if(outcome = 'bound', bound, named)
    GROUP BY ALL
), steps(outcome, step, b0, b1, b2) AS (
    SELECT outcome, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM training GROUP BY outcome HAVING max(y) > 0
    UNION ALL
    SELECT outcome, step + 1,
           b0 + if(step % 2 = 0, ln(sum(n * y) / sum(n * m)), 0),
           b1 - if(step % 4 = 1, tanh(sum(n * (x1 * (m - y) + b1))
                   / (sum(n) + sum(n * m * x1) * sum(n * m * (1 - x1)) / sum(n * m))), 0),
           b2 - if(step % 4 = 3, tanh(sum(n * (x2 * (m - y) + b2))
                   / (sum(n) + sum(n * m * x2) * sum(n * m * (1 - x2)) / sum(n * m))), 0)
    FROM (SELECT *, exp(b0 + b1 * x1 + b2 * x2) AS m FROM steps JOIN training USING (outcome))
    WHERE step < 161
    GROUP BY outcome, step, b0, b1, b2
), fitted AS (
    SELECT outcome, b0, b1, b2,
           if(min(y) < max(y),
              1 - sum(n * (y * ln(greatest(y, 1) / m) - y + m))
                  / sum(n * (y * ln(greatest(y, 1) / mean) - y + mean)), NULL) AS explained
    FROM (SELECT *, exp(b0 + b1 * x1 + b2 * x2) AS m,
                 sum(n * y) OVER (PARTITION BY outcome) / sum(n) OVER (PARTITION BY outcome) AS mean
          FROM steps JOIN training USING (outcome) WHERE step = 161)
    GROUP BY ALL
)
SELECT outcome,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM training WHERE training.outcome = outcomes.outcome)
           AS prospects,
       b0 AS intercept, b1 AS coef_not_yet_bought, b2 AS coef_anonymous,
       explained AS deviance_explained
FROM (VALUES ('bound'), ('lead')) AS outcomes(outcome) LEFT JOIN fitted USING (outcome)
