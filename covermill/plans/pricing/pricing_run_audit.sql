-- uses: typed_prices
WITH covers(breadth, cover, package_name) AS (
    VALUES (1, 'tiers', 'RC'), (2, 'vol_incendie', 'RC+'), (3, 'tous_risques', 'TR')
), asked AS (
    SELECT id_client, cover, count(*) AS n_requests
    FROM pricing_requests JOIN covers USING (package_name) GROUP BY ALL
), answered AS (
    SELECT id_client, cover, count(*) AS n_answers, count(DISTINCT premium_ht) AS prices,
           max(line_id) FILTER (premium_ht IS NOT NULL) AS line_id
    FROM typed_prices GROUP BY ALL
), matched AS (
    FROM asked FULL JOIN answered USING (id_client, cover) JOIN covers USING (cover)
    LEFT JOIN (SELECT line_id, premium_ht, pure_premium FROM typed_prices) USING (line_id)
    WHERE id_client IS NOT NULL
)
SELECT id_client, cover, coalesce(n_requests, 0) AS requests, coalesce(n_answers, 0) AS answers,
       CASE WHEN requests = 0 THEN 'unrequested' WHEN answers = 0 THEN 'unanswered'
            WHEN prices = 0 THEN 'unpriced' WHEN prices > 1 THEN 'conflicting'
            ELSE 'priced' END AS outcome,
       premium_ht::DOUBLE AS premium_ht, pure_premium,
       (premium_ht::DOUBLE < round(pure_premium, 6)) IS TRUE AS below_cost,
       EXISTS (FROM matched AS other WHERE other.id_client = m.id_client
               AND other.breadth < m.breadth AND other.premium_ht > m.premium_ht) AS below_narrower
FROM matched AS m
