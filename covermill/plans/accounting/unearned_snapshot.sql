-- uses: ledger_rows, policy_exposure, policies
WITH parts AS (
    SELECT policy_number,
           if(accounting_period = '2023-06', written_premium, 0) AS written,
           if(accounting_period = '2023-06', earned_premium, 0) AS earned,
           if(accounting_period > '2023-06' AND policy_period_bound_date < DATE '2023-07-01',
              earned_premium, 0) AS unearned
    FROM ledger_rows
    UNION ALL BY NAME
    SELECT policy_number, is_cancellation,
           written_ratio / nullif(sum(written_ratio) OVER (PARTITION BY policy_period_id), 0)
               AS part
    FROM ledger_rows
    WHERE accounting_period = '2023-06' AND policy_period_id IS NOT NULL
      AND premium_ht_paid_to_insurer IS DISTINCT FROM 0
    UNION ALL BY NAME
    SELECT policy_number, earned_exposure FROM policy_exposure WHERE accounting_period = '2023-06'
)
SELECT reinsurer_segment,
       sum(written) AS written_premium, sum(earned) AS earned_premium,
       sum(unearned) AS unearned_premium,
       coalesce(sum(part), 0) AS written_exposure,
       coalesce(sum(part) FILTER (is_cancellation IS NOT TRUE), 0) AS net_written_exposure,
       coalesce(sum(earned_exposure), 0) AS earned_exposure
FROM parts JOIN policies USING (policy_number)
WHERE reinsurer_segment IS NOT NULL
GROUP BY ALL
