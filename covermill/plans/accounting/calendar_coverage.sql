SELECT count(*) AS invoice_rows,
       min(policy_period_effective_date) AS first_effective,
       min(policy_period_bound_date) AS first_bound,
       max(cover_end) AS last_end,
       count(*) FILTER (cover_end > DATE '2025-01-01') AS ends_after,
       count(*) FILTER (policy_period_effective_date < DATE '2023-01-01') AS starts_before,
       count(*) FILTER (year(policy_period_bound_date) NOT IN (2023, 2024)) AS bound_outside,
       ends_after = 0 AS covered
FROM (SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1
                AS cover_end
      FROM invoices)
