-- uses: policies
SELECT claim_id, policy_name, total_cost::DOUBLE AS total_cost,
       coalesce(claim_date, date_opened) AS loss_date, job_number IS NOT NULL AS matched,
       policy_id, reinsurer_segment, policy_period_start, vh_purchase_date
FROM claims LEFT JOIN policies ON policy_name = policy_number
