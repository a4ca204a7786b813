SELECT account_id, job_number, submission_created_at::DATE AS submission_created_at, period_status,
       is_from_aggregator, policy_risk_profile, package_name,
       md_crm_coefficient::DOUBLE AS md_crm_coefficient,
       total_premium_rpt::DOUBLE AS total_premium_rpt
FROM submissions AS s
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY s.submission_created_at NULLS LAST, job_number) = 1
