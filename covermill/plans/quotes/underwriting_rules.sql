-- uses: quotation_base
SELECT job_number,
       (md_crm_coefficient > 1) IS TRUE AS malus,
       (driver_age < if(policy_risk_profile = 'Young Driver', 18, 21)) IS TRUE AS too_young,
       (md_license_country NOT IN (
           'AT', 'BE', 'BG', 'CY', 'CZ', 'DE', 'DK', 'EE', 'ES', 'FI', 'FR', 'GR', 'HR', 'HU',
           'IE', 'IT', 'LT', 'LU', 'LV', 'MT', 'NL', 'PL', 'PT', 'RO', 'SE', 'SI', 'SK'
       )) IS TRUE AS foreign_licence,
       (vh_usage = 'Tournee') IS TRUE AS rounds,
       n_terminations > 0 AS was_terminated,
       n_claims > 2 AS many_claims,
       malus OR too_young OR foreign_licence OR rounds OR was_terminated OR many_claims
           AS excluded_driver,
       (driver_age BETWEEN 18 AND 24 AND weight_ratio < 8.5
        OR driver_age BETWEEN 25 AND 30 AND weight_ratio < 7.5) IS TRUE AS low_ratio,
       (driver_age BETWEEN 19 AND 23 AND (groupe > 32 OR classe > 'K')
        OR driver_age > 23 AND (groupe > 39 OR classe > 'S')) IS TRUE AS group_class,
       (vitesse_maxi > 235) IS TRUE AS too_fast,
       (vehicle_age > 30) IS TRUE AS old_vehicle,
       low_ratio OR group_class OR too_fast OR old_vehicle AS excluded_vehicle,
       (md_code_departement IN ('13', '93')) IS TRUE AS area_13_93,
       (md_code_departement = '98') IS TRUE AS area_monaco,
       area_13_93 OR area_monaco AS excluded_area
FROM submissions JOIN quotation_base USING (job_number)
