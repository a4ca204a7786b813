-- uses: premium_ledger, policy_exposure
-- What each policy number wrote, earned and claimed from January to June 2023.
SELECT policy_number, coalesce(sum(written), 0) AS written_premium,
       coalesce(sum(earned), 0) AS earned_premium, coalesce(sum(unearned), 0) AS unearned_premium,
       coalesce(sum(exposure), 0) AS earned_exposure, count(claim_id) AS claim_count,
       coalesce(sum(total_cost), 0) AS claim_cost
FROM (SELECT policy_number, if(accounting_period <= '2023-06', written_premium, 0) AS written,
             if(accounting_period <= '2023-06', earned_premium, 0) AS earned,
             if(accounting_period > '2023-06', earned_premium, 0) AS unearned
      FROM premium_ledger
      UNION ALL BY NAME
      SELECT policy_number, earned_exposure AS exposure
      FROM policy_exposure WHERE accounting_period <= '2023-06'
      UNION ALL BY NAME
      SELECT policy_name AS policy_number, claim_id, total_cost FROM claims
      WHERE coalesce(claim_date, date_opened) BETWEEN DATE '2023-01-01' AND DATE '2023-06-30')
GROUP BY policy_number
