-- uses: policies
SELECT claim_id, (row_number() OVER (ORDER BY total_cost DESC NULLS LAST, claim_id))::INT AS place,
       policy_name, nature, total_cost::DOUBLE AS total_cost, reserved::DOUBLE AS reserved,
       reinsurer_segment
FROM claims LEFT JOIN policies ON policy_name = policy_number
WHERE nature IN ('CORPOREL', 'MAT/CORP')
QUALIFY place <= 30
