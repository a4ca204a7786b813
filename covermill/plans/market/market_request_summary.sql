-- uses: segmented_offers
WITH firsts AS (
    FROM segmented_offers
    QUALIFY row_number() OVER (PARTITION BY custom_qr_id ORDER BY custom_offer_id) = 1
), rival AS (
    FROM segmented_offers WHERE assureur IN ('Assureur 10', 'Assureur 46')
    QUALIFY row_number() OVER (
        PARTITION BY custom_qr_id ORDER BY position_vue NULLS LAST, prix NULLS LAST) = 1
), ranks AS (
    SELECT custom_qr_id, min(prix) FILTER (position_vue = 1) AS p1,
           min(prix) FILTER (position_vue = 3) AS p3, min(prix) FILTER (position_vue = 5) AS p5,
           count(*) AS offers
    FROM segmented_offers GROUP BY ALL
)
SELECT custom_qr_id, f.couverture_demandee AS cover, f.segment,
       2023 - f.annee_naissance AS driver_age, f.mediane::DOUBLE AS mediane,
       p1::DOUBLE AS rank1_price, p3::DOUBLE AS rank3_price, p5::DOUBLE AS rank5_price,
       rival.position_vue AS benchmark_rank, rival.prix::DOUBLE AS benchmark_price,
       least(offers, 10)::INT AS offer_count
FROM firsts AS f JOIN ranks USING (custom_qr_id) LEFT JOIN rival USING (custom_qr_id)
