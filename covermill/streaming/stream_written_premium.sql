SELECT strftime(policy_period_bound_date, '%Y-%m') AS accounting_period, count(*) AS invoice_count,
       coalesce(sum(premium_ht_paid_to_insurer), 0)::DOUBLE AS written_premium
FROM (FROM invoices
      QUALIFY row_number() OVER (
          PARTITION BY invoice_id
          ORDER BY update_time DESC NULLS LAST, premium_ht_paid_to_insurer DESC NULLS LAST,
                   policy_period_bound_date DESC NULLS LAST) = 1)
GROUP BY ALL
