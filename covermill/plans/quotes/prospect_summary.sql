-- uses: quote_facts
SELECT prospect_id, max(not_yet_bought) AS not_yet_bought, max(aggregator) AS aggregator,
       max(anonymous) AS anonymous, max(named) AS named, max(bound) AS bound,
       count(*) AS quotes, min(quote_day) AS first_day, max(quote_day) AS last_day
FROM quote_facts GROUP BY prospect_id
