SELECT job_number, account_id, policy_number, bind_date,
       total_premium_rpt::DOUBLE AS total_premium_rpt,
       count(*) OVER (PARTITION BY account_id) AS bound_count,
       row_number() OVER (PARTITION BY account_id
                          ORDER BY submission_created_at NULLS LAST, job_number) AS bound_order
FROM submissions
WHERE period_status = 'Bound' AND account_id IS NOT NULL
QUALIFY bound_count > 1
