-- uses: market_positioning
WITH rivals AS (
    SELECT custom_qr_id, assureur, min(prix)::DOUBLE AS price FROM market_offers
    WHERE assureur IS NOT NULL AND prix IS NOT NULL GROUP BY ALL
)
SELECT custom_qr_id, cover, own_price, count(assureur) AS competitors,
       1 + count(*) FILTER (price < own_price) AS own_rank,
       if(own_top5, 0, round(own_price - rank5_price, 2)) AS cut_to_top5
FROM market_positioning LEFT JOIN rivals USING (custom_qr_id)
WHERE own_price IS NOT NULL
GROUP BY ALL
