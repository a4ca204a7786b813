-- uses: coded_values
SELECT stacked_risks.* EXCLUDE (raw_values),
       min(code) FILTER (feature = 'cover') AS cover_code,
       min(code) FILTER (feature = 'usage') AS usage_code,
       min(code) FILTER (feature = 'parking') AS parking_code,
       min(code) FILTER (feature = 'financing') AS financing_code,
       min(code) FILTER (feature = 'housing') AS housing_code,
       min(code) FILTER (feature = 'title') AS title_code
FROM stacked_risks JOIN coded_values USING (origin, row_id)
GROUP BY ALL
