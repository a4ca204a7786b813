-- uses: two_day_counts
SELECT channel, dimension, category, is_total, q1 AS quotes_1, q2 AS quotes_2,
       round_even(100 * v1 / nullif(q1, 0), 0)::BIGINT AS footprint_1,
       round_even(100 * v2 / nullif(q2, 0), 0)::BIGINT AS footprint_2,
       round_even(100 * c1 / nullif(v1, 0), 0)::BIGINT AS conversion_1,
       round_even(100 * c2 / nullif(v2, 0), 0)::BIGINT AS conversion_2
FROM two_day_counts WHERE day = DATE '2023-06-20'
