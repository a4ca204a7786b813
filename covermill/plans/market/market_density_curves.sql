-- uses: benchmark_price_gap
WITH settings(series, chart, low, high, factor) AS (VALUES
    ('own_elr', 'elr', 0, 3, 0.10), ('benchmark_elr', 'elr', 0, 3, 0.10),
    ('own_price', 'price', 0, 2000, 0.25), ('benchmark_price', 'price', 0, 2000, 0.25),
    ('gap', 'gap', -1000, 1000, 0.25), ('gap_ratio', 'gap_ratio', -2, 2, 0.25)
), kept AS (
    SELECT series, cover, value, low, high,
           factor * stddev_samp(value) OVER curve * count(*) OVER curve ** -0.2 AS width,
           count(*) OVER (PARTITION BY chart, if(chart = series, NULL, cover)) AS chart_size
    FROM (UNPIVOT benchmark_price_gap ON COLUMNS(* EXCLUDE (custom_qr_id, cover))
          INTO NAME series VALUE value)
    JOIN settings USING (series)
    WHERE value BETWEEN low AND high
    WINDOW curve AS (PARTITION BY series, cover)
    QUALIFY min(value) OVER curve < max(value) OVER curve
), summed AS (
    SELECT series, cover, point::INT AS point_index, low + (high - low) * point / 199 AS x,
           sum(exp(-0.5 * ((low + (high - low) * point / 199 - value) / width) ** 2)
               / (chart_size * width * sqrt(2 * pi()))) AS height
    FROM kept, range(200) AS grid(point)
    GROUP BY ALL
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM summed
