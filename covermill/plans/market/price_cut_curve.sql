-- uses: market_positioning
WITH tried AS (
    SELECT cover, cut::INT AS cut_percent, pure_premium, price_ht * (1 - cut / 100) AS premium,
           round(own_price - price_ttc * cut / 100, 6) <= rank5_price AS wins
    FROM market_positioning, range(0, 31, 5) AS cuts(cut)
    WHERE own_price IS NOT NULL
)
SELECT cover, cut_percent, count(*) AS priced_requests, count(*) FILTER (wins) AS top5_requests,
       top5_requests / priced_requests AS top5_share,
       coalesce(sum(premium) FILTER (wins), 0) AS top5_premium,
       sum(pure_premium) FILTER (wins) / nullif(top5_premium, 0) AS top5_elr
FROM tried
GROUP BY cover, cut_percent
