-- uses: underwriting_rules, risk_bands
WITH taken AS (
    SELECT * FROM submissions
    JOIN underwriting_rules USING (job_number)
    JOIN risk_bands USING (job_number)
    JOIN quotation_base USING (job_number)
    WHERE carrier_quote_id IS NOT NULL
      AND NOT (excluded_driver OR excluded_vehicle OR excluded_area)
), traits AS (
    SELECT job_number, refused, name || '=' || value AS trait
    FROM (UNPIVOT (SELECT job_number, has_formulas IS NOT TRUE AS refused, COLUMNS('_band$'),
                          groupe::VARCHAR AS groupe, classe, policy_risk_profile,
                          md_code_departement, vh_usage, package_name
                   FROM taken)
          ON COLUMNS(* EXCLUDE (job_number, refused)))
), pairs AS (
    SELECT job_number, a.refused, [a.trait, b.trait] AS held
    FROM traits AS a JOIN traits AS b USING (job_number) WHERE a.trait < b.trait
), patterns AS (
    SELECT held, count(*) AS quotes, count(*) FILTER (refused) AS refused
    FROM (SELECT refused, [trait] AS held FROM traits
          UNION ALL SELECT refused, held FROM pairs
          UNION ALL SELECT pairs.refused, held || [trait]
                    FROM pairs JOIN traits USING (job_number) WHERE held[2] < trait)
    GROUP BY held
), qualifying AS (
    SELECT * FROM patterns,
        (SELECT count(*) AS all_quotes, count(*) FILTER (has_formulas IS NOT TRUE) AS all_refused
         FROM taken)
    WHERE refused >= 5 AND 100 * refused >= all_refused
      AND refused * all_quotes >= 2 * all_refused * quotes
)
SELECT array_to_string(held, ' & ') AS pattern, len(held) AS n_traits, quotes, refused,
       refused / quotes AS refused_share, refused_share * all_quotes / all_refused AS lift
FROM qualifying AS whole
WHERE NOT EXISTS (FROM qualifying AS part
                  WHERE len(part.held) < len(whole.held) AND list_has_all(whole.held, part.held))
