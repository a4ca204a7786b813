-- uses: quote_facts
WITH people AS (
    SELECT if(max(aggregator), 'aggregator', 'organic') AS channel,
           min(bind_date) FILTER (bound AND bind_date <= DATE '2023-06-20') AS bind_day,
           greatest(coalesce(bind_day, DATE '2023-06-20') - min(quote_day), 0)::INT AS duration_days
    FROM quote_facts WHERE quote_day <= DATE '2023-06-20' GROUP BY person
), exits AS (
    SELECT channel, duration_days,
           (sum(count(*)) OVER (PARTITION BY channel ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(bind_day) AS bound, count(*) - count(bind_day) AS censored
    FROM people GROUP BY channel, duration_days
)
SELECT *, product(1 - bound / at_risk) OVER (PARTITION BY channel ORDER BY duration_days)
              AS unbound_share
FROM exits
