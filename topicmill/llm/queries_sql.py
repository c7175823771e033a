"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER next || ' ' || lead(word, 2) OVER next AS phrase
    FROM words WINDOW next AS (PARTITION BY row_no ORDER BY place)
), covered AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS repeated FROM covered GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND n_symbols <= 0.1::DOUBLE * n_words
           AND n_dup_lines <= 0.3::DOUBLE * len(lines)
           AND len(regexp_extract_all(body, '\p{Lu}{2,}')) <= 0.4::DOUBLE * n_words
           AND len(list_filter(words, lambda word: NOT regexp_matches(word, '\p{L}'))) <= 0.3::DOUBLE * n_words
           AND len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•‣◦] '))) <= 0.9::DOUBLE * len(lines)
           AND len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               <= 0.3::DOUBLE * len(lines)
           AND NOT contains(lower(body), 'lorem ipsum') AS kept
FROM texts LEFT JOIN repeats USING (row_no)
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
), tokens AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_uses FROM tokens GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, lang_uses::HUGEINT AS lang_uses, count(row_no)::HUGEINT AS uses
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN tokens USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, uses,
           1 + 1000000000 * (uses + 2) // sum(uses + 2) OVER own AS p,
           1 + 1000000000 * (lang_uses + 2) // sum(lang_uses + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), differences AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS difference
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(difference)::BIGINT AS value
    FROM differences WHERE source != item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE uses > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

REPEATED_WORD_RUNS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next AS phrase
    FROM words WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY place + 19 <= n_words
), covered AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS body
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
