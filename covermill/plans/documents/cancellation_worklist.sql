-- uses: document_compliance
SELECT *, (days_left < 0) IS TRUE AS overdue,
       (SELECT count(*) FROM claims WHERE policy_name = policy_number AND status = 'OUVERT')
           AS open_claims,
       (SELECT coalesce(sum(reserved), 0)::DOUBLE FROM claims
        WHERE policy_name = policy_number AND status = 'OUVERT') AS open_reserve
FROM (SELECT policy_number, issued, n_pending,
             list_sort(list(DISTINCT document_type)) AS pending_types,
             min(deadline) AS deadline, min(days_left) AS days_left
      FROM document_compliance WHERE pending GROUP BY ALL)
