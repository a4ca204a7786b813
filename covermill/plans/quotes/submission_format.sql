-- uses: quote_facts
SELECT job_number, quote_day,
       (period_start - md_birthdate) / 365.2425 AS driver_age,
       (period_start - md_license_date) / 365.2425 AS licence_years,
       (period_start - vh_circulation_date) / 365.2425 AS vehicle_age,
       (period_start - vh_insurance_end_date)::INT AS days_uninsured,
       carrier_quote_id IS NOT NULL AS called, viewed, bound, bind_date IS NOT NULL AS contract,
       aggregator AND named AS is_lead, not_yet_bought
FROM quote_facts
