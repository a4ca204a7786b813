-- uses: benchmark_price_gap
SELECT cover, measure_name, count(value) AS n, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM (SELECT cover, 'gap' AS measure_name, gap AS value FROM benchmark_price_gap
      UNION ALL SELECT cover, 'gap_ratio', gap_ratio FROM benchmark_price_gap)
GROUP BY ALL
