SELECT job_number, policy_number, ph_email, min(sent_at) AS first_sent_at
FROM submissions JOIN signatures ON ph_email = recipient_email
WHERE period_status = 'Bound' AND etat = 'Complété'
GROUP BY ALL
