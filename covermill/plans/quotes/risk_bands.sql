-- uses: submission_format, band_edges
SELECT job_number,
       arg_max(category, edge) FILTER (dimension = 'driver_band' AND edge <= driver_age)
           AS driver_band,
       arg_max(category, edge) FILTER (dimension = 'vehicle_band' AND edge <= vehicle_age)
           AS vehicle_band,
       arg_max(category, edge) FILTER (dimension = 'licence_band' AND edge <= licence_years)
           AS licence_band,
       arg_max(category, edge)
           FILTER (dimension = 'claims_band' AND edge <= coalesce(len(previous_claims), 0))
           AS claims_band,
       arg_max(category, edge) FILTER (dimension = 'crm_band' AND edge <= md_crm_coefficient)
           AS crm_band
FROM submissions JOIN submission_format USING (job_number), band_edges
GROUP BY ALL
