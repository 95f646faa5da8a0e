WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), starts AS (
    SELECT lang, words, unnest(generate_series(1, len(words))) AS start FROM worded
), counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM starts, generate_series(1, 4) AS sizes(size)
    WHERE start + size - 1 <= len(starts.words)
    GROUP BY 1, 2
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), cuts AS (
    SELECT *, unnest(generate_series(1, len(words) - 1)) AS k
    FROM candidates AS shorter
    WHERE NOT EXISTS (
        FROM candidates AS longer
        WHERE longer.lang = shorter.lang AND len(longer.words) > len(shorter.words) AND 100 * longer.a >= 80 * shorter.a
          AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, phrase, a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
