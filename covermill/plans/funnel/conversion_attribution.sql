-- uses: quote_facts
WITH chosen AS (
    SELECT 'first' AS which, * FROM quote_facts
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY submission_created_at NULLS LAST, job_number) = 1
    UNION ALL
    SELECT 'last', * FROM quote_facts
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY submission_created_at DESC NULLS LAST, job_number) = 1
), bindings AS (
    SELECT * FROM quote_facts WHERE bound
    QUALIFY row_number() OVER (PARTITION BY account_id
        ORDER BY bind_date NULLS LAST, job_number) = 1
)
SELECT account_id, which, q.job_number, q.quote_day, q.viewed,
       b.job_number IS NOT NULL AS account_bound, (b.bind_date - q.quote_day)::INT AS bind_delay,
       (bind_delay = 0) IS TRUE AS bound_0, (bind_delay <= 3) IS TRUE AS bound_3,
       b.total_premium_rpt::DOUBLE AS bound_premium
FROM chosen AS q LEFT JOIN bindings AS b USING (account_id)
WHERE account_id IS NOT NULL
