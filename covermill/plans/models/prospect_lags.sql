-- uses: quote_facts
-- Prospects with a dated quote up to the report date, and the days from their first to last.
SELECT max(bound) AS bound, max(named) AS named, max(not_yet_bought) AS not_yet_bought,
       max(anonymous) AS anonymous, max(quote_day) - min(quote_day) AS lag_days
FROM quote_facts
WHERE quote_day IS NULL OR quote_day <= DATE '2023-06-20'
GROUP BY person
HAVING lag_days IS NOT NULL
