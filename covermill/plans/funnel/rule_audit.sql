-- uses: underwriting_rules
WITH breaches AS (
    SELECT job_number, rule_name, count(*) OVER (PARTITION BY job_number) = 1 AS sole
    FROM (UNPIVOT underwriting_rules
          ON COLUMNS(* EXCLUDE (job_number, excluded_driver, excluded_vehicle, excluded_area))
          INTO NAME rule_name VALUE broken)
    WHERE broken
)
SELECT coalesce(rule_name, 'none') AS rule_name, count(*) AS quotes,
       count(*) FILTER (has_formulas) AS viewed, avg((has_formulas IS TRUE)::INT) AS footprint,
       count(*) FILTER (sole) AS sole_quotes,
       avg((has_formulas IS TRUE)::INT) FILTER (sole) AS sole_footprint
FROM submissions LEFT JOIN breaches USING (job_number)
WHERE carrier_quote_id IS NOT NULL
GROUP BY ALL
