WITH displays AS (
    SELECT custom_qr_id, requested_at, mediane FROM market_offers
    QUALIFY row_number() OVER (PARTITION BY custom_qr_id ORDER BY custom_offer_id) = 1
), ranks AS (
    SELECT d.custom_qr_id, d.mediane, position_vue AS r,
           min(prix) FILTER (prix > 0 AND position_vue BETWEEN 1 AND 5) AS price
    FROM displays AS d JOIN market_offers AS o
      ON o.custom_qr_id = d.custom_qr_id AND o.requested_at IS NOT DISTINCT FROM d.requested_at
     AND o.mediane IS NOT DISTINCT FROM d.mediane
    GROUP BY ALL
), lowest AS (
    SELECT custom_qr_id, least(greatest(max(r), 1), 5) AS listed_offers,
           greatest(listed_offers, min(2 * r - 1) FILTER (price = mediane),
                    max(2 * r) FILTER (price < mediane)) AS inferred_offers
    FROM ranks GROUP BY custom_qr_id
)
SELECT DISTINCT custom_qr_id, mediane::DOUBLE AS mediane, listed_offers,
       NULL::INT AS inferred_offers, NULL::INT AS most_offers, 'short list' AS basis
FROM ranks JOIN lowest USING (custom_qr_id)
WHERE listed_offers < 5
UNION ALL
SELECT custom_qr_id, mediane::DOUBLE AS mediane, listed_offers, inferred_offers,
       least(10, max(2 * r - 1) FILTER (price = ranks.mediane AND 2 * r - 1 >= inferred_offers),
             min(2 * r - 2) FILTER (price > ranks.mediane AND 2 * r - 2 >= inferred_offers))
           AS most_offers,
       CASE WHEN ranks.mediane IS NULL THEN 'listed'
            WHEN inferred_offers = most_offers THEN 'median' ELSE 'range' END AS basis
FROM ranks JOIN lowest USING (custom_qr_id)
WHERE listed_offers = 5
GROUP BY custom_qr_id, ranks.mediane, listed_offers, inferred_offers
