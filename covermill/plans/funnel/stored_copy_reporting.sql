-- uses: dated_weights, segment_flags, underwriting_rules, pending_conversion
WITH titled AS (
    SELECT w.*, probability,
           unnest(['Total', if(alcohol, 'alcohol', NULL), if(non_payment, 'non payment', NULL),
                   if(many_claims, 'many claims', NULL),
                   if(excluded_vehicle, 'excluded vehicle', NULL),
                   if(months_insured < 9, 'short history', NULL)]) AS title
    FROM dated_weights AS w JOIN segment_flags USING (job_number)
    JOIN underwriting_rules USING (job_number) JOIN quotation_base USING (job_number)
    JOIN pending_conversion USING (job_number)
    WHERE report_date = DATE '2023-06-20'
)
SELECT title, if(grouping(reinsurer_segment) = 1, 'Total', reinsurer_segment) AS axis_value,
       grouping(reinsurer_segment) = 1 AS is_total, count(*) AS quotes,
       sum(submitted_weight) AS submitted, sum(viewed_weight) AS viewed, sum(lead_weight) AS leads,
       count(*) FILTER (bound) AS policies, sum(probability) AS pending
FROM titled
WHERE title IS NOT NULL
GROUP BY title, ROLLUP (reinsurer_segment)
