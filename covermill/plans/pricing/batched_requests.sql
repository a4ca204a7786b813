SELECT request_id, strftime(date_start, '%Y-%m') AS file_month,
       CASE package_name WHEN 'RC' THEN 'tiers' WHEN 'RC+' THEN 'vol_incendie'
                         WHEN 'TR' THEN 'tous_risques' END AS cover,
       * EXCLUDE (request_id)
FROM pricing_requests
