-- uses: quote_facts
SELECT policy_id, max(asked) AS counts, max(asked) > 10 AS flagged
FROM (SELECT *, count(*) OVER (PARTITION BY person) AS asked FROM quote_facts)
WHERE bound AND policy_id IS NOT NULL
GROUP BY policy_id
