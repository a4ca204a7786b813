-- The chain-ladder method on claim counts, as of the standard run date.
WITH known AS (
    SELECT strftime(lost, '%Y-%m') AS loss_month,
           date_diff('month', lost, DATE '2023-09-30')::INT AS age_months,
           date_diff('month', lost, date_opened) AS delay
    FROM (SELECT *, coalesce(claim_date, date_opened) AS lost FROM claims)
    WHERE date_opened <= DATE '2023-09-30' AND lost <= DATE '2023-09-30'
), growths AS (
    SELECT step, count(*) FILTER (delay <= step + 1) / nullif(count(*) FILTER (delay <= step), 0)
                     AS growth
    FROM known, range(age_months) AS steps(step)
    GROUP BY step
), developed AS (
    SELECT *, (SELECT coalesce(product(growth), 1) FROM growths WHERE step >= age_months)
                  AS development_factor
    FROM (SELECT loss_month, age_months, count(*) AS reported_claims FROM known GROUP BY ALL)
)
SELECT *, reported_claims * development_factor AS ultimate_claims,
       ultimate_claims - reported_claims AS unreported_claims
FROM developed
