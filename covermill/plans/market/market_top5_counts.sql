-- uses: market_positioning
SELECT cover, priced, own_top5, benchmark_top5, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY cover) AS cover_share
FROM market_positioning WHERE cover IS NOT NULL
GROUP BY cover, priced, own_top5, benchmark_top5
