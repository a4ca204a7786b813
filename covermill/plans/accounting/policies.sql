-- The first bound submission of each policy number.
SELECT *
FROM submissions
WHERE period_status = 'Bound' AND policy_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_number ORDER BY job_number) = 1
