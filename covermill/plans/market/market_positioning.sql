-- uses: market_request_summary, typed_prices
WITH answers AS (
    FROM typed_prices WHERE premium_ht IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_client, cover ORDER BY line_id DESC) = 1
)
SELECT custom_qr_id, r.cover, segment, rank5_price, benchmark_price,
       premium_ht::DOUBLE AS price_ht, premium_ttc::DOUBLE AS price_ttc, pure_premium,
       (premium_ttc + CASE segment[1] WHEN '1' THEN 21.60 WHEN '2' THEN 21.60 WHEN '3' THEN 17.50
                           WHEN '4' THEN 25 ELSE 0 END)::DOUBLE AS own_price,
       line_id IS NOT NULL AS priced,
       (own_price <= rank5_price) IS TRUE AS own_top5,
       benchmark_price IS NOT NULL AS benchmark_top5,
       priced AND benchmark_top5 AND NOT own_top5 AS only_benchmark,
       own_top5 AND NOT benchmark_top5 AS only_own
FROM market_request_summary AS r
LEFT JOIN answers ON id_client = custom_qr_id AND answers.cover = r.cover
