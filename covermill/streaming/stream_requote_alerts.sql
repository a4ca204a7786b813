-- uses: quote_facts
SELECT md_birthdate, vh_make, vh_model, md_postcode, count(*) AS quotes,
       min(submission_created_at) AS first_at,
       list(submission_created_at ORDER BY submission_created_at)[11] AS alert_at,
       max(submission_created_at) AS last_at, max(bound) AS bound
FROM quote_facts
WHERE joined_key IS NOT NULL AND submission_created_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 10
