"""DuckDB SQL for the queries on stored clustering runs."""

from topicmill.plans.common_sql import ASSIGNMENTS_CTE, REQUESTS_CTE

_TRANSITION_CTES = f"""{ASSIGNMENTS_CTE},
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY project_id ORDER BY run_no) AS turn FROM assignments),
moves AS (
    SELECT b.project_id, b.run_no, a.run_no AS previous_run, b.cluster_no, a.cluster_no AS previous_cluster,
           count(*) AS documents
    FROM numbered a JOIN numbered b ON a.project_id = b.project_id AND a.doc_id = b.doc_id AND a.turn + 1 = b.turn
    GROUP BY ALL)"""

ALL_ASSIGNMENTS = (
    "SELECT doc_id, project_id, run_no, cluster_no, assigned_at FROM clusters"
)

CLUSTERED_DOCUMENTS = f"""
WITH {ASSIGNMENTS_CTE}
SELECT project_id, doc_id, doc_type, title, body, lang, coalesce(n.cluster_no, p.cluster_no) AS cluster_no,
       doc_version + (coalesce(n.cluster_no, p.cluster_no) IS DISTINCT FROM p.cluster_no)::integer AS doc_version
FROM papers p LEFT JOIN newest n USING (project_id, doc_id)"""

RECONCILIATION = f"""
WITH {ASSIGNMENTS_CTE}
SELECT project_id, doc_id, p.cluster_no AS index_cluster, n.cluster_no AS table_cluster,
       CASE WHEN doc_version IS NULL THEN 'no_document'
            WHEN coalesce(p.cluster_no, n.cluster_no) IS NULL THEN 'unclustered'
            WHEN n.cluster_no IS NULL THEN 'not_in_run' WHEN p.cluster_no IS NULL THEN 'not_written'
            WHEN p.cluster_no = n.cluster_no THEN 'agrees' ELSE 'differs' END AS status
FROM papers p FULL JOIN newest n USING (project_id, doc_id)"""

STALE_DOCUMENT_SHARES = f"""
WITH {REQUESTS_CTE}, {ASSIGNMENTS_CTE}
SELECT project_id, count(*) AS documents, count(*) FILTER (run_no IS NULL) AS unassigned,
       count(*) FILTER (run_no IS NOT NULL AND replaced_at > coalesce(assigned_at, '-infinity')) AS stale,
       (unassigned + stale) / count(*) AS outdated_share
FROM indexed LEFT JOIN newest USING (project_id, doc_id) GROUP BY project_id"""

CLUSTER_SIZES = f"""
WITH {ASSIGNMENTS_CTE}, sizes AS (
    SELECT project_id, run_no, cluster_no, count(*) AS documents FROM assignments GROUP BY ALL)
SELECT *, documents / sum(documents) OVER (PARTITION BY project_id, run_no) AS share,
       row_number() OVER (PARTITION BY project_id, run_no ORDER BY documents DESC, cluster_no)::integer AS size_rank
FROM sizes"""

TRANSITIONS = f"""
WITH {_TRANSITION_CTES}
SELECT * EXCLUDE (previous_run),
       row_number() OVER (
           PARTITION BY project_id, run_no, cluster_no ORDER BY documents DESC, previous_cluster) = 1 AS main_source
FROM moves"""

RUN_AGREEMENT = f"""
WITH {_TRANSITION_CTES},
cells AS (
    SELECT project_id, run_no, previous_run, documents AS c, sum(documents) OVER (PARTITION BY project_id, run_no) AS n,
           sum(documents) OVER (PARTITION BY project_id, run_no, cluster_no) AS a,
           sum(documents) OVER (PARTITION BY project_id, run_no, previous_cluster) AS b
    FROM moves),
totals AS (
    SELECT project_id, run_no, previous_run, n, sum(c * (c - 1) / 2) AS together, sum(c * (a + b - 2) / 4) AS most,
           sum(c * (a - 1) / 2) * sum(c * (b - 1) / 2) / (n * (n - 1) / 2) AS expected,
           sum(c / n * ln(c * n / (a * b))) AS information, sum(c / n * (ln(n / a) + ln(n / b))) / 2 AS mean_entropy
    FROM cells WHERE n >= 2 GROUP BY project_id, run_no, previous_run, n)
SELECT project_id, run_no, previous_run, n::bigint AS documents,
       if(most = expected, 1, (together - expected) / (most - expected)) AS adjusted_rand,
       if(mean_entropy = 0, 1, information / mean_entropy) AS nmi
FROM totals"""
