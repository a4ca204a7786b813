WITH wide AS (
    SELECT {'row_count': count(*),
            'null_count': count(*) - count(COLUMNS(*)),
            'distinct_count': count(DISTINCT COLUMNS(*)),
            'low': min(COLUMNS(*))::VARCHAR,
            'high': max(COLUMNS(*))::VARCHAR,
            'mean': avg(try_cast(COLUMNS(*)::VARCHAR AS DOUBLE)),
            'kind': typeof(min(COLUMNS(*)))}
    FROM market_offers
)
SELECT column_name, facts.row_count, facts.null_count, facts.distinct_count,
       if(facts.kind = 'TIMESTAMP', facts.low[:19], facts.low) AS min_value,
       if(facts.kind = 'TIMESTAMP', facts.high[:19], facts.high) AS max_value,
       if(regexp_matches(facts.kind, 'INT|DECIMAL'), facts.mean, NULL) AS mean_value
FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME column_name VALUE facts)
