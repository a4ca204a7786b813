-- uses: quote_facts
-- The quotes known on the two standard report dates, with their buckets and weights.
SELECT *,
       CASE WHEN quote_day = report_date THEN '1. D day'
            WHEN quote_day >= report_date - 6 THEN '2. W Week' ELSE '3. > 1 week' END AS bucket,
       1 / count(*) OVER prospect AS submitted_weight,
       if(carrier_quote_id IS NULL, 0, 1 / count(carrier_quote_id) OVER prospect) AS called_weight,
       if(viewed, 1 / count(*) FILTER (viewed) OVER prospect, 0) AS viewed_weight,
       if(named, 1 / count(*) FILTER (named) OVER prospect, 0) AS lead_weight,
       if(bound, 1 / count(*) FILTER (bound) OVER prospect, 0) AS bound_weight
FROM quote_facts, (VALUES (DATE '2023-06-20'), (DATE '2023-06-22')) AS dates(report_date)
WHERE quote_day IS NULL OR quote_day <= report_date
WINDOW prospect AS (PARTITION BY report_date, prospect_id)
