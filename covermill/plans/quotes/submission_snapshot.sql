WITH entries AS (
    SELECT job_number, 'previous_claims' AS history,
           generate_subscripts(previous_claims, 1) AS place,
           unnest(previous_claims, max_depth := 2)
    FROM submissions
    UNION ALL BY NAME
    SELECT job_number, 'previous_insurers' AS history,
           generate_subscripts(previous_insurers, 1) AS place,
           unnest(previous_insurers, max_depth := 2)
    FROM submissions
    UNION ALL BY NAME
    SELECT job_number, 'previous_terminations' AS history,
           generate_subscripts(previous_terminations, 1) AS place,
           unnest(previous_terminations, max_depth := 2)
    FROM submissions
    UNION ALL BY NAME
    SELECT job_number, 'previous_license_cancellations_suspensions' AS history,
           generate_subscripts(previous_license_cancellations_suspensions, 1) AS place,
           unnest(previous_license_cancellations_suspensions, max_depth := 2)
    FROM submissions
)
SELECT job_number, history, (place - 1)::INT AS entry_index, event_date,
       coalesce(category, insurer_name, reason) AS detail,
       coalesce(months_insured, months_lost) AS n_months, at_fault, amount::DOUBLE AS amount
FROM entries
