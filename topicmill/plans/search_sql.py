"""DuckDB SQL for the exact similarity queries, using brute-force pairwise comparison."""

from topicmill.plans.common_sql import (
    POST_COUNTS_CTE,
    POST_WEIGHTS_CTE,
    dct,
    english_terms,
    valid_vectors,
)

_TOP_TEN_CTES = f"""probes AS MATERIALIZED (FROM ({valid_vectors("probe_vectors")}) WHERE len(features) = 32 AND norm > 0),
stored AS MATERIALIZED (FROM ({valid_vectors("feature_vectors")}) WHERE len(features) = 32 AND norm > 0),
pairs AS (
    SELECT probe_id, vector_id, list_dot_product(p.features, s.features) / p.norm / s.norm AS cosine
    FROM probes p, stored s),
top AS (
    SELECT probe_id,
           row_number() OVER (PARTITION BY probe_id ORDER BY round(cosine, 9) DESC, vector_id)::integer AS rank,
           vector_id, cosine
    FROM pairs QUALIFY rank <= 10)"""

_FOLDER_CENTROID_CTES = """sums AS (
    SELECT folder, term, sum(unit_weight) AS total FROM weights WHERE weight > 0 GROUP BY ALL),
centres AS (SELECT folder, term, total / sqrt(sum(total * total) OVER (PARTITION BY folder)) AS direction FROM sums)"""

NEAREST_VECTORS = f"WITH {_TOP_TEN_CTES} SELECT * FROM top"

TRUNCATED_SEARCH_HITS = f"""
WITH {_TOP_TEN_CTES},
lengths(kept) AS (VALUES (4), (8), (16)),
cut_probes AS (
    SELECT probe_id, kept, {dct("features", "kept")} AS cut, sqrt(list_dot_product(cut, cut)) AS size
    FROM probes, lengths),
cut_stored AS (
    SELECT vector_id, kept, {dct("features", "kept")} AS cut, sqrt(list_dot_product(cut, cut)) AS size
    FROM stored, lengths),
short AS (
    SELECT probe_id, kept, vector_id,
           if(least(p.size, s.size) < 1e-9, 0, list_dot_product(p.cut, s.cut) / p.size / s.size) AS score
    FROM cut_probes p JOIN cut_stored s USING (kept)
    QUALIFY row_number() OVER (PARTITION BY probe_id, kept ORDER BY round(score, 9) DESC, vector_id) <= 10)
SELECT probe_id, kept, count(rank) AS hits FROM short LEFT JOIN top USING (probe_id, vector_id) GROUP BY ALL"""

SEARCH_RESULTS = f"""
WITH {POST_WEIGHTS_CTE},
asked AS (
    SELECT search_id, term, sum(idf) AS asked_weight
    FROM (SELECT search_id, unnest({english_terms("query_text")}) AS term FROM search_queries) JOIN idfs USING (term)
    WHERE idf > 0 GROUP BY ALL),
scaled AS (SELECT *, asked_weight / sqrt(sum(pow(asked_weight, 2)) OVER (PARTITION BY search_id)) AS share FROM asked),
scores AS (
    SELECT search_id, file_path, sum(share * unit_weight) AS cosine FROM scaled JOIN weights USING (term) GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(cosine, 9) DESC, file_path)::integer AS rank,
       file_path, cosine
FROM scores QUALIFY rank <= 10"""

SIMILAR_POSTS = f"""
WITH {POST_WEIGHTS_CTE}
SELECT a.file_path AS path_a, b.file_path AS path_b, sum(a.unit_weight * b.unit_weight) AS cosine,
       a.folder = b.folder AS same_folder
FROM weights a JOIN weights b ON a.term = b.term AND a.file_path < b.file_path
GROUP BY ALL HAVING round(cosine, 9) >= 0.8"""

FOLDER_COSINES = f"""
WITH {POST_WEIGHTS_CTE}, {_FOLDER_CENTROID_CTES},
folders AS (SELECT DISTINCT folder FROM centres),
products AS (
    SELECT a.folder AS folder_a, b.folder AS folder_b, sum(a.direction * b.direction) AS cosine
    FROM centres a JOIN centres b USING (term) GROUP BY ALL)
SELECT folder_a, folder_b, coalesce(cosine, 0) AS cosine
FROM folders a(folder_a) JOIN folders b(folder_b) ON folder_a < folder_b
LEFT JOIN products USING (folder_a, folder_b)"""

PREDICTED_FOLDERS = f"""
WITH {POST_COUNTS_CTE},
fresh AS (SELECT file_path FROM post_files QUALIFY modified_at > max(modified_at) OVER () - INTERVAL 7 DAY),
older AS (SELECT * FROM counts ANTI JOIN fresh USING (file_path)),
idfs AS (
    SELECT term, ln(((SELECT count(*) FROM post_files) - (SELECT count(*) FROM fresh) + 1) / (count(*) + 1)) AS idf
    FROM older GROUP BY term),
scaled AS (
    SELECT *, occurrences * idf AS weight,
           weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_path)) AS unit_weight
    FROM counts JOIN idfs USING (term) WHERE idf > 0),
weights AS (SELECT * FROM scaled ANTI JOIN fresh USING (file_path)),
{_FOLDER_CENTROID_CTES},
scores AS (
    SELECT file_path, c.folder AS predicted_folder, sum(unit_weight * direction) AS cosine
    FROM fresh JOIN scaled USING (file_path) JOIN centres c USING (term) GROUP BY ALL),
best AS (
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY round(cosine, 9) DESC, predicted_folder) = 1),
unseen AS (SELECT file_path, count(*) AS terms FROM counts ANTI JOIN idfs USING (term) GROUP BY ALL)
SELECT file_path, predicted_folder, cosine, coalesce(terms, 0) AS unseen_terms
FROM fresh LEFT JOIN best USING (file_path) LEFT JOIN unseen USING (file_path)"""
