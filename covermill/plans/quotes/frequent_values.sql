WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * EXCLUDE (previous_claims, previous_insurers, previous_terminations,
                            previous_license_cancellations_suspensions)
                   REPLACE (strftime(submission_created_at, '%Y-%m-%d %H:%M:%S.%f')
                            AS submission_created_at)
          FROM submissions)
)
SELECT column_name, value_text, count(*) AS value_count,
       count(*) / (SELECT count(*) FROM submissions) AS row_share,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS value_rank
FROM texts UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value_text
HAVING 200 * count(*) >= (SELECT count(*) FROM submissions)
