SELECT *, viewed / quotes AS footprint, contracts / nullif(viewed, 0) AS conversion_rate
FROM (SELECT submission_created_at::DATE AS quote_day,
             if(is_from_aggregator, 'aggregator', 'organic') AS channel, count(*) AS quotes,
             count(*) FILTER (has_formulas) AS viewed, count(bind_date) AS contracts
      FROM submissions WHERE submission_created_at IS NOT NULL GROUP BY ALL)
