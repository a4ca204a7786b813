-- uses: quote_facts, risk_bands, band_edges
-- Counts on the day of each two-day report and a week before, per channel and category.
WITH reports(day) AS (VALUES (DATE '2023-06-20'), (DATE '2023-06-16')),
channels(channel) AS (VALUES ('organic'), ('campaign'), ('total')),
seen AS (
    SELECT day, channel, dimension, category, quote_day, viewed, bind_date
    FROM (UNPIVOT (FROM quote_facts JOIN risk_bands USING (job_number))
          ON policy_risk_profile, driver_band, vehicle_band, licence_band, claims_band, crm_band
          INTO NAME dimension VALUE category), reports, channels
    WHERE quote_day IN (day, day - 7)
      AND CASE channel WHEN 'organic' THEN NOT is_from_aggregator
               WHEN 'campaign' THEN aggregator AND utm_campaign = 'compare_a' ELSE true END
), listed AS (
    FROM seen
    UNION ALL BY NAME SELECT day, channel, dimension, category FROM reports, channels, band_edges
    UNION ALL BY NAME SELECT day, channel, 'policy_risk_profile' AS dimension FROM reports, channels
)
SELECT day, channel, dimension, coalesce(listed.category, 'Total') AS category,
       grouping(listed.category) = 1 AS is_total,
       count(*) FILTER (quote_day = day) AS q1, count(*) FILTER (quote_day < day) AS q2,
       count(*) FILTER (viewed AND quote_day = day) AS v1,
       count(*) FILTER (viewed AND quote_day < day) AS v2,
       count(bind_date) FILTER (quote_day = day) AS c1,
       count(bind_date) FILTER (quote_day < day) AS c2
FROM listed
GROUP BY day, channel, dimension, ROLLUP (listed.category)
HAVING grouping(listed.category) = 1 OR listed.category IS NOT NULL
