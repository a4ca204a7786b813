-- uses: months
-- Every invoice row against every month, as an accountant would tabulate it.
WITH ended AS (
    SELECT *, coalesce(policy_period_cancellation_date, policy_period_expiration_date) - 1
               AS cover_end
    FROM invoices
    WHERE policy_number IS NOT NULL AND invoice_number IS NOT NULL
), measured AS (
    SELECT *,
           if(cover_end = policy_period_effective_date, 1,
              cover_end - policy_period_effective_date) AS duration,
           least(month_stop, cover_end) - greatest(month_begin, policy_period_effective_date)
               AS span,
           if(span = 0 AND duration = 1, 1, span) AS covered
    FROM ended, months
), weighed AS (
    SELECT *,
           if(covered > 0 AND duration > 0, covered / duration, 0) AS earned_weight,
           if(policy_period_bound_date >= month_begin AND policy_period_bound_date < month_stop,
              1, 0) AS written_weight
    FROM measured
), totalled AS (
    SELECT *,
           sum(written_weight) OVER invoice AS written_total,
           sum(earned_weight) OVER invoice AS earned_total
    FROM weighed
    WINDOW invoice AS (PARTITION BY policy_number, invoice_number)
), rated AS (
    SELECT *,
           if(written_total > 0, written_weight / written_total, 0) AS written_ratio,
           CASE WHEN earned_total > 0 THEN earned_weight / earned_total
                WHEN written_ratio = 1 THEN 1 ELSE 0 END AS earned_ratio
    FROM totalled
)
SELECT *,
       written_ratio * coalesce(premium_ht_paid_to_insurer, 0) AS written_premium,
       earned_ratio * coalesce(premium_ht_paid_to_insurer, 0) AS earned_premium
FROM rated
WHERE written_ratio > 0 OR earned_ratio > 0
