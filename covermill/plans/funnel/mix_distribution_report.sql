-- uses: two_day_counts
WITH shares AS (
    SELECT channel, dimension, c.category, c.is_total,
           100 * c.q1 / nullif(t.q1, 0) AS quote_share_1,
               100 * c.q2 / nullif(t.q2, 0) AS quote_share_2,
           100 * c.v1 / nullif(t.v1, 0) AS viewed_share_1,
           100 * c.v2 / nullif(t.v2, 0) AS viewed_share_2,
           100 * c.c1 / nullif(t.c1, 0) AS contract_share_1,
           100 * c.c2 / nullif(t.c2, 0) AS contract_share_2
    FROM two_day_counts AS c JOIN two_day_counts AS t USING (day, channel, dimension)
    WHERE day = DATE '2023-06-16' AND t.is_total
)
SELECT channel, dimension, category, is_total,
       if(is_total, 100, round_even(COLUMNS('.*_share_.'), 0))::BIGINT
FROM shares
