-- Quotes and first offers under the same column names, categories still in their own words.
SELECT 'quote' AS origin, job_number AS row_id,
       2023 - year(md_birthdate) AS driver_age, 2023 - year(md_license_date) AS licence_years,
       2023 - year(vh_circulation_date) AS vehicle_age, (100 * md_crm_coefficient)::BIGINT AS crm,
       coalesce(list_sum([entry.months_insured FOR entry IN previous_insurers]), 0)::BIGINT
           AS months_insured,
       coalesce(len(previous_claims), 0) AS n_claims, vh_annual_km::BIGINT AS annual_km,
       [package_name, vh_usage, vh_parking, vh_financing_method, md_housing, md_prefix]
           AS raw_values
FROM submissions
UNION ALL
SELECT 'market', custom_qr_id, 2023 - annee_naissance, 2023 - annee_permis, 2023 - annee_vehicule,
       auto_pri_his_bonus_taux, auto_pri_his_assur_anteced, nb_sinistres, km_annuel,
       [couverture_demandee, usage_vehicule, stationnement, financement, logement, civilite]
FROM market_offers
QUALIFY row_number() OVER (PARTITION BY custom_qr_id ORDER BY custom_offer_id) = 1
