"""DuckDB SQL for the tokenization and stop word queries."""

from topicmill.functions.text import STOP_LISTS
from topicmill.plans.common_sql import POST_COUNTS_CTE, stop_list, words

WHITESPACE_TOKENS = r"""
WITH cut AS (
    SELECT project_id, doc_id,
           regexp_split_to_array(regexp_replace(lower(body), '[ \t\n\v\f\r]+$', ''), '[ \t\n\v\f\r]') AS tokens
    FROM papers WHERE NOT regexp_full_match(body, '[ \t\n\v\f\r]+'))
SELECT project_id, doc_id, (generate_subscripts(tokens, 1) - 1)::integer AS pos, unnest(tokens) AS token FROM cut"""

PATTERN_TOKENS = rf"""
WITH texts AS (SELECT doc_id, lower(coalesce(text, '')) AS text FROM documents),
modes AS (
    SELECT doc_id, 'gaps' AS mode, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS tokens FROM texts
    UNION ALL SELECT doc_id, 'ascii_words', regexp_extract_all(text, '[a-z0-9_]{{2,}}') FROM texts
    UNION ALL SELECT doc_id, 'letters', {words("text")} FROM texts)
SELECT doc_id, mode, len(tokens) AS token_count, len(list_distinct(tokens)) AS distinct_tokens,
       coalesce(array_to_string(tokens, ' '), '') AS joined_tokens
FROM modes"""

FILTERED_TOKENS = f"""
WITH filtered AS (
    SELECT *, list_filter(raw_tokens, lambda t: t IS NULL OR NOT list_contains({stop_list("en")}, lower(t))) AS kept
    FROM token_rows)
SELECT sentence_id, (generate_subscripts(kept, 1) - 1)::integer AS pos, label, unnest(kept) AS token FROM filtered
UNION ALL SELECT sentence_id, -1, label, NULL FROM filtered WHERE coalesce(len(kept), 0) = 0"""

SENTENCES_WITHOUT_DOMINANT_TERMS = f"""
WITH {POST_COUNTS_CTE},
dominant AS (SELECT term FROM uses GROUP BY term HAVING 1000 * count(*) >= (SELECT count(*) FROM uses)),
lists AS (SELECT {stop_list("en")} AS builtin, coalesce(list(term), []) AS added FROM dominant),
sentences AS (
    SELECT *, coalesce(raw_tokens, []) AS tokens,
           list_filter(tokens, lambda t: t IS NULL OR NOT list_contains(builtin || added, lower(t))) AS kept
    FROM token_rows, lists)
SELECT sentence_id, label, len(list_filter(tokens, lambda t: list_contains(builtin, lower(t)))) AS removed_builtin,
       len(list_filter(tokens, lambda t: list_contains(added, lower(t)))) AS removed_added,
       len(kept) AS kept_count, coalesce(array_to_string(kept, ' '), '') AS kept_tokens
FROM sentences"""

STOP_WORD_SHARES = f"""
WITH lists(code, listed) AS (VALUES {", ".join(f"('{lang}', {stop_list(lang)})" for lang in STOP_LISTS)})
SELECT coalesce(code, 'other') AS lang_group, count(*) AS sentences,
       coalesce(sum(len(raw_tokens)), 0)::bigint AS tokens,
       coalesce(sum(len(list_filter(raw_tokens, lambda t: list_contains(listed, lower(t))))), 0)::bigint AS removed,
       removed / nullif(tokens, 0) AS removed_share
FROM token_rows LEFT JOIN lists ON lang = code GROUP BY code"""
