"""DuckDB SQL for the queries on term counts and weights."""

from topicmill.plans.common_sql import POST_COUNTS_CTE, POST_WEIGHTS_CTE, english_terms

TERM_COUNTS = f"WITH {POST_COUNTS_CTE} SELECT file_path, term, occurrences FROM counts"

VOCABULARY = f"""
WITH {POST_COUNTS_CTE}, totals AS (
    SELECT term, sum(occurrences)::bigint AS occurrences, count(*) AS df FROM counts GROUP BY term)
SELECT term, (row_number() OVER (ORDER BY occurrences DESC, term) - 1)::integer AS term_index, occurrences, df
FROM totals WHERE df >= 2 AND 2 * df <= (SELECT count(*) FROM post_files) QUALIFY term_index < 262144"""

INVERSE_FREQUENCIES = (
    f"WITH {POST_WEIGHTS_CTE} SELECT term, df, if(df >= 2, idf, 0) AS idf FROM idfs"
)

TFIDF_WEIGHTS = (
    f"WITH {POST_WEIGHTS_CTE} SELECT file_path, term, weight, unit_weight FROM weights"
)

CURRENT_TERMS = f"""
WITH {POST_WEIGHTS_CTE},
ages AS (
    SELECT *, ((SELECT epoch_us(max(modified_at)) FROM post_files) - epoch_us(modified_at)) / 86400e6 AS age
    FROM weights),
scores AS (SELECT folder, term, sum(exp(-age / 7) * idf) AS score FROM ages GROUP BY ALL)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY round(score, 6) DESC, term)::integer AS rank, term, score
FROM scores QUALIFY rank <= 20"""

MODEL_VECTORS = f"""
WITH {POST_COUNTS_CTE},
vocabulary AS (SELECT *, ln(((SELECT count(*) FROM post_files) + 1) / (df + 1)) AS idf FROM ({VOCABULARY})),
texts AS (
    SELECT 'post' AS kind, file_path AS item, body FROM posts
    UNION ALL SELECT 'search', search_id::varchar, query_text FROM search_queries),
entries AS (
    SELECT kind, item, term_index, term, count(*) AS uses, count(*) * first(idf) AS weight
    FROM (SELECT kind, item, unnest({english_terms("body")}) AS term FROM texts) JOIN vocabulary USING (term)
    GROUP BY kind, item, term_index, term),
scaled AS (SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY kind, item)) AS unit_weight FROM entries)
SELECT kind, item, coalesce(term_index, -1) AS term_index, term, coalesce(uses, 0) AS occurrences,
       coalesce(weight, 0) AS weight, coalesce(unit_weight, 0) AS unit_weight,
       (SELECT count(*) FROM vocabulary)::integer AS vector_size
FROM texts LEFT JOIN scaled USING (kind, item)"""
