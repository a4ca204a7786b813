-- uses: claim_fraud_review, quote_facts
SELECT c.claim_id, q.job_number, c.policy_name, review_note,
       coalesce(claim_date, date_opened) AS loss_date, date_opened, p.reinsurer_segment,
       p.policy_period_start, p.vh_purchase_date,
       if(q.job_number IS NULL, NULL, row_number() OVER (
           PARTITION BY c.claim_id ORDER BY q.submission_created_at NULLS LAST, q.job_number))
           AS quote_order,
       (q.job_number = p.job_number) IS TRUE AS is_binding, q.quote_day, q.period_status,
       q.md_crm_coefficient::DOUBLE AS md_crm_coefficient, q.vh_annual_km,
       q.total_premium_rpt::DOUBLE AS total_premium_rpt
FROM claims AS c
LEFT JOIN claim_fraud_review USING (claim_id)
LEFT JOIN policies AS p ON p.policy_number = c.policy_name
LEFT JOIN quote_facts AS binding ON binding.job_number = p.job_number
LEFT JOIN quote_facts AS q ON q.prospect_id = binding.prospect_id
WHERE review_note IS NOT NULL OR nature IN ('CORPOREL', 'MAT/CORP')
