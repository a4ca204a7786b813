-- uses: stacked_risks
-- One row per risk and categorical feature, with its shared code.
SELECT v.*, (SELECT min(shared_value) FROM feature_map AS m
             WHERE (m.feature, m.origin) = (v.feature, v.origin) AND m.raw_value = v.raw_value)
                 AS code
FROM (SELECT origin, row_id, unnest(raw_values) AS raw_value,
             unnest(['cover', 'usage', 'parking', 'financing', 'housing', 'title']) AS feature
      FROM stacked_risks) AS v
