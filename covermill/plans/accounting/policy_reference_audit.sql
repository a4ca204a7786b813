WITH used(source_table, policy_number, amount) AS (
    SELECT 'invoices', policy_number, coalesce(premium_ht_paid_to_insurer, 0) FROM invoices
    UNION ALL SELECT 'claims', policy_name, coalesce(total_cost, 0) FROM claims
    UNION ALL SELECT 'policy_documents', policy_number, NULL FROM policy_documents
    UNION ALL SELECT 'bound_policies', policy_number, NULL FROM bound_policies
), counted AS (
    SELECT *, (SELECT count(*) FROM submissions AS s
               WHERE period_status = 'Bound' AND s.policy_number = used.policy_number) AS bindings
    FROM used
)
SELECT source_table, policy_number,
       CASE WHEN policy_number IS NULL THEN 'missing'
            WHEN bindings = 0 THEN 'unknown' ELSE 'ambiguous' END AS problem,
       count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM counted WHERE bindings != 1 GROUP BY ALL
