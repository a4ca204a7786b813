-- uses: dated_weights
WITH along AS (
    SELECT axis, w.*,
           CASE axis WHEN 'week_number' THEN week_number::VARCHAR
                WHEN 'utm_campaign' THEN utm_campaign ELSE md_code_departement END AS value
    FROM (VALUES ('week_number'), ('md_code_departement'), ('utm_campaign')) AS axes(axis)
    LEFT JOIN dated_weights AS w ON report_date = DATE '2023-06-20'
)
SELECT axis, if(grouping(value) = 1, 'Total', value) AS axis_value, grouping(value) = 1 AS is_total,
       count(job_number) AS quotes, coalesce(sum(submitted_weight), 0) AS submitted,
       coalesce(sum(viewed_weight), 0) AS viewed, coalesce(sum(lead_weight), 0) AS leads,
       count(*) FILTER (bound) AS policies
FROM along
GROUP BY axis, ROLLUP (value)
HAVING grouping(value) = 1 OR count(job_number) > 0
