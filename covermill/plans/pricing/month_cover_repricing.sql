-- uses: bulk_pricing, batched_requests
SELECT request_id, first.id_client, file_month, cover, if(repriced, 2, 1) AS tariff_version,
       first.ok AND factor IS NOT NULL AS ok, factor * first.premium_ht AS premium_ht,
       factor * first.premium_ttc AS premium_ttc,
       if(repriced, first.premium_ht, NULL) AS previous_ht
FROM bulk_pricing AS first
JOIN (SELECT *, (file_month = '2023-03' AND cover = 'tous_risques') IS TRUE AS repriced,
             if(repriced, if(pol_crm_main_driver > 1, NULL, 0.9), 1) AS factor
      FROM batched_requests) USING (request_id)
