-- uses: segment_flags, underwriting_rules
-- For each quote, the names of all its true flags.
WITH wide AS (
    SELECT s.*, u.* EXCLUDE (job_number), is_from_aggregator IS TRUE AS aggregator,
           list_contains(endings, 'Driving License Suspension') AS ended_suspension,
           list_contains(endings, 'Driving License Cancellation') AS ended_cancellation,
           list_contains(endings, 'Claims') AS ended_claims,
           list_contains(endings, 'False Declaration') AS ended_false,
           md_code_departement = '13' AS area_13, md_code_departement = '93' AS area_93,
           driver_age BETWEEN 19 AND 23 AND groupe > 32 AS young_group,
           driver_age BETWEEN 19 AND 23 AND classe > 'K' AS young_class,
           driver_age > 23 AND groupe > 39 AS adult_group,
           driver_age > 23 AND classe > 'S' AS adult_class,
           driver_age BETWEEN 18 AND 24 AND weight_ratio < 8.5 AS ratio_18_24,
           driver_age BETWEEN 21 AND 24 AND weight_ratio < 8.5 AS ratio_21_24,
           driver_age BETWEEN 25 AND 30 AND weight_ratio < 7.5 AS ratio_25_30,
           months_insured < 9 AS short_history, months_insured >= 9 AS long_history,
           months_insured BETWEEN 0 AND 35 AS history_0_35,
           period_start - vh_insurance_end_date < 7 AS gap_under_7,
           period_start - vh_insurance_end_date < 30 AS gap_under_30
    FROM (SELECT *, [entry.reason FOR entry IN previous_terminations] AS endings FROM submissions)
    JOIN quotation_base USING (job_number)
    JOIN segment_flags AS s USING (job_number)
    JOIN underwriting_rules AS u USING (job_number)
)
SELECT job_number, coalesce(list(flag) FILTER (raised), []) AS raised
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (job_number)) INTO NAME flag VALUE raised)
GROUP BY job_number
