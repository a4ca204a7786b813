-- uses: market_positioning
SELECT custom_qr_id, cover, segment, price_ht, price_ttc,
       (CASE segment[1] WHEN '1' THEN 21.60 WHEN '2' THEN 21.60 WHEN '3' THEN 17.50
             WHEN '4' THEN 25 ELSE 0 END)::DOUBLE AS assistance_fee,
       own_price, pure_premium, pure_premium / nullif(price_ht, 0) AS own_elr,
       own_elr * nullif(price_ttc, 0) / nullif(own_price, 0) AS adjusted_elr
FROM market_positioning WHERE priced
