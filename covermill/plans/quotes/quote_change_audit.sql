-- uses: quote_facts
SELECT q.job_number, q.policy_number, count(*) AS earlier_quotes,
       bool_or(e.md_crm_coefficient > q.md_crm_coefficient) IS TRUE AS crm_lowered,
       bool_or(len(e.previous_claims) > len(q.previous_claims)) IS TRUE AS claims_dropped,
       bool_or(e.vh_annual_km > q.vh_annual_km) IS TRUE AS km_lowered,
       bool_or(e.md_license_date > q.md_license_date) IS TRUE AS licence_backdated,
       max(e.total_premium_rpt - q.total_premium_rpt)::DOUBLE AS premium_drop
FROM quote_facts AS q
JOIN quote_facts AS e ON e.person = q.person AND e.submission_created_at < q.submission_created_at
WHERE q.bound
GROUP BY ALL
