-- uses: reinsurer_premium, claims_by_month
SELECT accounting_period, reinsurer_segment, DATE '2023-09-30' AS run_date,
       * EXCLUDE (accounting_period, reinsurer_segment)
FROM reinsurer_premium LEFT JOIN claims_by_month USING (accounting_period, reinsurer_segment)
