-- The answers of the rehearsal tariff.
SELECT request_id, id_client, premium IS NOT NULL AS ok, premium AS premium_ht,
       1.25 * premium AS premium_ttc,
       CASE WHEN base IS NULL THEN 'ValueError: the package is unknown'
            WHEN premium IS NULL THEN 'ValueError: the bonus-malus coefficient is missing'
       END AS message
FROM (SELECT *,
             CASE package_name WHEN 'RC' THEN 400 WHEN 'RC+' THEN 520 WHEN 'TR' THEN 740 END
                 AS base,
             base * if(isfinite(pol_crm_main_driver), pol_crm_main_driver, NULL)
                 * (1 + if(isfinite(pol_declared_annual_km), pol_declared_annual_km, 0) / 100000)
                 AS premium
      FROM pricing_requests)
