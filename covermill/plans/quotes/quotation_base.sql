-- uses: quote_facts
SELECT job_number, prospect_id,
       floor((period_start - md_birthdate) / 365.2425)::INT AS driver_age,
       floor((period_start - md_license_date) / 365.2425)::INT AS licence_years,
       floor((period_start - vh_circulation_date) / 365.2425)::INT AS vehicle_age,
       groupe, classe, vitesse_maxi, poids_a_sec / nullif(puissance_din_cv, 0) AS weight_ratio,
       coalesce(len(previous_claims), 0)::INT AS n_claims,
       coalesce(len(previous_insurers), 0)::INT AS n_insurers,
       coalesce(len(previous_terminations), 0)::INT AS n_terminations,
       coalesce(len(previous_license_cancellations_suspensions), 0)::INT AS n_licence_losses,
       coalesce(list_sum([entry.months_insured FOR entry IN previous_insurers]), 0)::BIGINT
           AS months_insured,
       bound
FROM quote_facts LEFT JOIN vehicles ON vh_sra_code = sra_identifiant
