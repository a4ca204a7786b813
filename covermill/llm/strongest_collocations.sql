WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) AS t(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 10
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), contained AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3
)
SELECT lang,
       row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM cuts
      WHERE NOT EXISTS (FROM contained AS longer
                        WHERE longer.lang = cuts.lang AND longer.words = cuts.words
                          AND 100 * longer.f >= 50 * cuts.a))
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
