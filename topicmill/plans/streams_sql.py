"""DuckDB SQL for the final output of the streaming jobs, written as batch queries over the full tables."""

from topicmill.plans.common_sql import (
    ASSIGNMENTS_CTE,
    HEADERS_CTE,
    POST_WEIGHTS_CTE,
    REQUESTS_CTE,
    VECTOR_CTES,
    dct,
    nearest_class,
)

MESSAGES = f"""
WITH {HEADERS_CTE}
SELECT message_id, file_path, h['subject'] AS subject, body, count(*) OVER (PARTITION BY message_id) AS files
FROM copies QUALIFY copy_no = 1"""

TERM_HISTORY = f"""
WITH {POST_WEIGHTS_CTE}
SELECT term, sum(occurrences)::bigint AS occurrences, df, idf, min(modified_at)::date AS first_day
FROM weights GROUP BY ALL"""

CURRENT_DOCUMENTS = f"WITH {REQUESTS_CTE} SELECT project_id, doc_id, request_id, title, body, lang, cluster_no FROM indexed"

CURRENT_CLUSTERS = f"""
WITH {ASSIGNMENTS_CTE}, latest AS (FROM assignments QUALIFY run_no = max(run_no) OVER (PARTITION BY project_id, doc_id))
SELECT project_id, doc_id, title, coalesce(l.cluster_no, p.cluster_no) AS cluster_no, run_no
FROM papers p LEFT JOIN latest l USING (project_id, doc_id)"""

HOURLY_ACTIVITY = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS requests, count(reason) AS rejected,
       count(DISTINCT (project_id, doc_id)) FILTER (reason IS NULL) AS documents,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late
FROM requests GROUP BY ALL"""

DAILY_ASSIGNMENTS = f"""
WITH {VECTOR_CTES},
reduced AS (SELECT vector_id, label, created_at, {dct("features", "8")} AS features FROM usable),
{nearest_class("reduced")}
SELECT created_at::date AS created_day, class AS nearest_label, count(*) AS vectors,
       if(avg(sq_distance) < 1e-9, 0, avg(sq_distance)) AS mean_sq_distance
FROM nearest JOIN reduced USING (vector_id) GROUP BY ALL"""
