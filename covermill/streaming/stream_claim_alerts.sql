-- uses: claim_fraud_review
SELECT claim_id, policy_id, loss_date, near_start, late, no_third_party, many_quotes
FROM claim_fraud_review
