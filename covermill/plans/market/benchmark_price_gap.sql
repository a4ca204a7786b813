-- uses: market_positioning
SELECT custom_qr_id, cover, own_price, benchmark_price,
       pure_premium / nullif(price_ht, 0) AS own_elr,
       pure_premium / nullif(benchmark_price * price_ht / nullif(price_ttc, 0), 0) AS benchmark_elr,
       round(own_price - benchmark_price, 2) AS gap,
       gap / nullif(benchmark_price, 0) AS gap_ratio
FROM market_positioning WHERE priced AND benchmark_top5 AND own_price > rank5_price
