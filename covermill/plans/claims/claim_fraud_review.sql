-- uses: claims_with_policy
SELECT claim_id, c.policy_name, policy_id, loss_date,
       (loss_date - policy_period_start)::INT AS days_from_start,
       (date_opened - loss_date)::INT AS days_to_open,
       watch_count,
       (days_from_start < 5) IS TRUE AS near_start,
       (days_to_open > 10) IS TRUE AS late,
       (accident_type IN ('ACC 2 VTM SANS TIERS IDENTIFIÉ (DELIT DE FUITE)', 'CHOC ANIMAL SAUVAGE'))
           IS TRUE AS no_third_party,
       (watch_count > 10) IS TRUE AS many_quotes,
       if(near_start, 'Close to purchase date : check Carte Grise', '')
           || if(late, ' - Late Claims', '')
           || if(no_third_party, ' - No identified Third Party - Cover only if Tout Risque', '')
           || if(many_quotes, ' - lots of submissions - indicator of potential Fraud at UW', '')
           AS review_note
FROM claims AS c
JOIN claims_with_policy USING (claim_id)
LEFT JOIN (SELECT policy_id, max(counts) AS watch_count FROM pricing_watch GROUP BY ALL)
    USING (policy_id)
WHERE status = 'OUVERT' AND review_note != ''
