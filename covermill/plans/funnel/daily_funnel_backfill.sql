-- uses: quote_facts
WITH weighed AS (
    SELECT report_date, bound,
           CASE WHEN quote_day = report_date THEN '1. D day'
                WHEN quote_day >= report_date - 6 THEN '2. W Week' ELSE '3. > 1 week' END AS bucket,
           1 / count(*) OVER prospect AS submitted_weight,
           if(viewed, 1 / count(*) FILTER (viewed) OVER prospect, 0) AS viewed_weight,
           if(named, 1 / count(*) FILTER (named) OVER prospect, 0) AS lead_weight
    FROM quote_facts, (SELECT DATE '2023-06-01' + n::INT AS report_date FROM range(30) AS r(n))
    WHERE quote_day IS NULL OR quote_day <= report_date
    WINDOW prospect AS (PARTITION BY report_date, person)
)
SELECT report_date, bucket, count(*) AS quotes, sum(submitted_weight) AS submitted,
       sum(viewed_weight) AS viewed, sum(lead_weight) AS leads, count(*) FILTER (bound) AS policies
FROM weighed GROUP BY ALL
