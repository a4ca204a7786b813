SELECT job_number, account_id, policy_id, policy_number,
       submission_created_at::DATE AS quote_day, bind_date,
       CASE is_from_aggregator WHEN true THEN 'aggregator' WHEN false THEN 'organic'
            ELSE 'unknown' END AS channel,
       online_offline, ph_email, md_prefix, md_crm_coefficient::DOUBLE AS md_crm_coefficient,
       md_license_country, vh_sra_code, vh_license_plate, vh_annual_km, package_name,
       total_premium_rpt::DOUBLE AS total_premium_rpt
FROM submissions
