"""Common table expressions for the ``*_sql`` modules.

Those modules hold straightforward reference implementations of the queries in DuckDB SQL, over views named
after the tables. The tests compare their results with Spark's; nothing here runs on Spark.
"""

from __future__ import annotations

import os
import zipfile
from pathlib import Path

import pyspark

from topicmill.functions.text import STOP_LISTS


def stop_list(lang: str) -> str:
    """Return Spark's stop words for ``lang`` as a SQL list, read from the MLlib jar so that no session is needed."""
    spark_homes = (
        Path(pyspark.__file__).parent,
        Path(os.environ.get("SPARK_HOME", "")),
    )
    with zipfile.ZipFile(
        next(jar for home in spark_homes for jar in home.glob("jars/spark-mllib_*.jar"))
    ) as jar:
        stop_words = (
            jar.read(f"org/apache/spark/ml/feature/stopwords/{STOP_LISTS[lang]}.txt")
            .decode()
            .splitlines()
        )
    return (
        "["
        + ", ".join("'" + word.replace("'", "''") + "'" for word in stop_words)
        + "]"
    )


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\p{{L}}{{2,}}')"


def english_terms(text: str) -> str:
    return f"list_filter({words(text)}, lambda word: NOT list_contains({stop_list('en')}, word))"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def json_int(document: str, path: str) -> str:
    value = f"try_cast(json_extract_string({document}, '{path}') AS integer)"
    return f"CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


POSTS_CTE = """posts AS (
    SELECT *, chr(10) || replace(raw_text, chr(13) || chr(10), chr(10)) AS content,
           nullif(strpos(content, chr(10) || chr(10)), 0) AS gap,
           substr(content, 2, gap - 1) AS head, substr(content, gap + 2) AS body
    FROM post_files)"""

HEADERS_CTE = rf"""{POSTS_CTE},
unfolded AS (
    SELECT file_path, string_split(regexp_replace(head, '[ \t]*(\n[ \t]+)+', ' ', 'g'), chr(10)) AS lines FROM posts),
lines AS (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM unfolded),
headers AS (
    SELECT file_path, lower(split_part(line, ':', 1)) AS header_name,
           arg_min(trim(substr(line, strpos(line, ':') + 1), ' ' || chr(9)), line_no) AS header_value,
           count(*) AS occurrences
    FROM lines WHERE regexp_matches(line, '^[^: \t]+:') GROUP BY ALL),
parsed AS (
    SELECT * FROM posts
    LEFT JOIN (SELECT file_path, map(list(header_name), list(header_value)) AS h FROM headers GROUP BY ALL)
    USING (file_path)),
copies AS (
    SELECT *, h['message-id'] AS message_id,
           row_number() OVER (PARTITION BY h['message-id'] ORDER BY modified_at, file_path) AS copy_no
    FROM parsed WHERE h['message-id'] != '')"""

POST_COUNTS_CTE = f"""{POSTS_CTE},
uses AS (SELECT file_path, folder, modified_at, unnest({english_terms("body")}) AS term FROM posts),
counts AS (SELECT *, count(*) AS occurrences FROM uses GROUP BY ALL)"""

POST_WEIGHTS_CTE = f"""{POST_COUNTS_CTE},
idfs AS (
    SELECT term, count(*) AS df, ln(((SELECT count(*) FROM post_files) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term),
weights AS (
    SELECT *, occurrences * idf AS weight,
           coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY file_path)), 0), 0) AS unit_weight
    FROM counts JOIN idfs USING (term))"""

REQUESTS_CTE = f"""received AS (
    SELECT DISTINCT *, CASE WHEN json_valid(doc_json) THEN doc_json END AS doc FROM index_requests),
requests AS (
    SELECT request_id, project_id, sent_at, received_at, doc,
           CASE WHEN json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN nullif(json_extract_string(doc, '$.id'), '') END AS doc_id,
           {json_string("doc", "$.title")} AS title, {json_string("doc", "$.body")} AS body,
           {json_string("doc", "$.lang")} AS lang, {json_int("doc", "$.cluster")} AS cluster_no,
           CASE WHEN project_id IS NULL THEN 'no_project' WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN doc_id IS NULL THEN 'bad_id' END AS reason
    FROM received),
writes AS (
    SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY sent_at, request_id) AS write_no
    FROM requests WHERE reason IS NULL),
winners AS (SELECT * FROM writes QUALIFY write_no = max(write_no) OVER (PARTITION BY project_id, doc_id)),
indexed AS (
    SELECT project_id, doc_id, 'paper' AS doc_type, w.title, w.body, w.lang, w.cluster_no,
           coalesce(doc_version, 0) + write_no AS doc_version, request_id, sent_at AS replaced_at
    FROM winners w LEFT JOIN papers USING (project_id, doc_id)
    UNION ALL
    SELECT project_id, doc_id, doc_type, title, body, lang, cluster_no, doc_version, NULL, NULL
    FROM papers ANTI JOIN winners USING (project_id, doc_id))"""

ASSIGNMENTS_CTE = """assignments AS (
    SELECT * FROM clusters WHERE project_id IS NOT NULL AND doc_id IS NOT NULL AND cluster_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, run_no, doc_id ORDER BY assigned_at DESC NULLS LAST, cluster_no DESC) = 1),
newest AS (SELECT * FROM assignments QUALIFY run_no = max(run_no) OVER (PARTITION BY project_id))"""


def valid_vectors(table: str) -> str:
    all_finite = "len(features) > 0 AND len(list_filter(features, lambda x: isfinite(x))) = len(features)"
    norm = "sqrt(list_sum(list_transform(features, lambda x: x * x)))"
    return f"SELECT *, {norm} AS norm FROM {table} WHERE {all_finite}"


def dct(vector: str, count: str) -> str:
    """Build SQL for the first ``count`` DCT-II coefficients of a list, computed directly from the definition."""
    cosine_terms = f"list_transform({vector}, lambda x, i: x * cos(pi() * (i - 0.5) * f / len({vector})))"
    return f"list_transform(range({count}), lambda f: sqrt(if(f = 0, 1, 2) / len({vector})) * list_sum({cosine_terms}))"


def nearest_class(table: str, order_by: str = "sq_distance") -> str:
    """Build CTEs for the ``distances`` from each vector in ``table`` to each class mean, and its ``nearest`` class."""
    return f"""cells AS (
    SELECT vector_id, label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS pos FROM {table}),
classes AS (
    SELECT label AS class, pos, avg(x) AS mean, var_pop(x) AS variance, count(*) AS size
    FROM cells WHERE label IS NOT NULL GROUP BY ALL),
distances AS (
    SELECT vector_id, label, class, sum(pow(x - mean, 2)) AS sq_distance
    FROM cells JOIN classes USING (pos) GROUP BY ALL),
nearest AS (
    SELECT *
    FROM distances QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY {order_by}, class) = 1)"""


VECTOR_CTES = f"valid AS ({valid_vectors('feature_vectors')}), usable AS (SELECT * FROM valid WHERE len(features) = 32)"
