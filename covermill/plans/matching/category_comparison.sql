-- uses: coded_values
SELECT *, CASE WHEN market_rows = 0 THEN 'quote' WHEN quote_rows = 0 THEN 'market'
               ELSE 'both' END AS found_in
FROM (SELECT feature, code IS NOT NULL AS mapped, coalesce(code, raw_value) AS category,
             count(*) FILTER (origin = 'quote') AS quote_rows,
             count(*) FILTER (origin = 'market') AS market_rows
      FROM coded_values GROUP BY ALL)
