-- uses: quote_facts
SELECT * EXCLUDE (asked), count(*) AS prospects, sum(asked)::BIGINT AS quotes
FROM (SELECT max(aggregator) AS aggregator, max(anonymous) AS anonymous,
             max(not_yet_bought) AS not_yet_bought, max(named) AS named, max(bound) AS bound,
             count(*) AS asked
      FROM quote_facts GROUP BY person)
GROUP BY ALL
