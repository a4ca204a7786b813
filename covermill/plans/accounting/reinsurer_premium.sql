-- uses: premium_ledger, policy_exposure, policies
WITH monthly AS (
    SELECT accounting_period, reinsurer_segment,
           sum(written_premium) AS written_premium, sum(earned_premium) AS earned_premium,
           coalesce(sum(written_exposure), 0) AS written_exposure,
           coalesce(sum(net_written_exposure), 0) AS net_written_exposure,
           coalesce(sum(earned_exposure), 0) AS earned_exposure
    FROM (FROM premium_ledger UNION ALL BY NAME FROM policy_exposure)
    JOIN policies USING (policy_number)
    WHERE reinsurer_segment IS NOT NULL
    GROUP BY ALL
), shown AS (
    SELECT DISTINCT least(accounting_period, '2023-06') AS accounting_period, reinsurer_segment
    FROM monthly
), later AS (
    SELECT reinsurer_segment, sum(earned_premium) AS unearned
    FROM monthly WHERE accounting_period > '2023-06' GROUP BY ALL
)
SELECT accounting_period, reinsurer_segment,
       coalesce(written_premium, 0) AS written_premium,
       coalesce(earned_premium, 0) AS earned_premium,
       if(accounting_period = '2023-06', coalesce(unearned, 0), NULL) AS unearned_premium,
       coalesce(written_exposure, 0) AS written_exposure,
       coalesce(net_written_exposure, 0) AS net_written_exposure,
       coalesce(earned_exposure, 0) AS earned_exposure
FROM shown
LEFT JOIN monthly USING (accounting_period, reinsurer_segment)
LEFT JOIN later USING (reinsurer_segment)
