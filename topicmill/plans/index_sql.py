"""DuckDB SQL for the queries on the document index."""

from topicmill.plans.common_sql import REQUESTS_CTE, json_int, json_string, words

_FIELD_JSON_PATHS = {
    "title": "$.doc.title",
    "body": "$.doc.body",
    "lang": "$.doc.lang",
    "cluster_no": "$.doc.cluster",
}

_UPDATE_CTES = """patches AS (
    SELECT DISTINCT *, CASE WHEN json_valid(patch_json) THEN patch_json END AS patch FROM update_requests),
updates AS (SELECT * FROM patches WHERE json_type(patch, '$.doc') = 'OBJECT')"""


def _patched_fields_sql(update_filter: str) -> str:
    """Build the aggregate expressions that apply partial updates to a document joined to its updates.

    Each field takes the latest value set by an update matching ``update_filter``, or else keeps its existing value.
    """
    field_exprs = []
    for column, path in _FIELD_JSON_PATHS.items():
        value = (json_int if column == "cluster_no" else json_string)("patch", path)
        sets_field = f"{update_filter} AND ({value} IS NOT NULL OR json_type(patch, '{path}') = 'NULL')"
        latest_value = (
            f"last({value} ORDER BY sent_at, update_id) FILTER ({sets_field})"
        )
        field_exprs.append(
            f"CASE WHEN bool_or({sets_field}) THEN {latest_value} ELSE first({column}) END AS {column}"
        )
    return ", ".join(field_exprs)


INDEXED_DOCUMENTS = (
    f"WITH {REQUESTS_CTE} SELECT * EXCLUDE (request_id, replaced_at) FROM indexed"
)

WEEKLY_SNAPSHOTS = f"""
WITH {REQUESTS_CTE},
weeks AS (SELECT DISTINCT date_trunc('week', received_at)::date AS week_start FROM index_requests),
so_far AS (
    SELECT week_start, project_id, doc_id, last(request_id ORDER BY write_no) AS request_id,
           last(title ORDER BY write_no) AS new_title, count(*) AS writes
    FROM weeks JOIN writes ON received_at < week_start + 7 GROUP BY ALL)
SELECT week_start, project_id, doc_id, request_id, if(request_id IS NULL, title, new_title) AS title,
       coalesce(doc_version, 0) + coalesce(writes, 0) AS doc_version
FROM (SELECT * FROM weeks, papers) FULL JOIN so_far USING (week_start, project_id, doc_id)"""

UPDATED_DOCUMENTS = f"""
WITH {_UPDATE_CTES}
SELECT project_id, doc_id, {_patched_fields_sql("true")}, count(update_id) AS updates
FROM papers LEFT JOIN updates USING (project_id, doc_id) GROUP BY project_id, doc_id"""

REPLAYED_DOCUMENTS = f"""
WITH {REQUESTS_CTE}, {_UPDATE_CTES},
applied AS (
    SELECT * FROM updates u
    WHERE EXISTS (FROM papers p WHERE p.project_id = u.project_id AND p.doc_id = u.doc_id)
       OR EXISTS (FROM writes w WHERE w.project_id = u.project_id AND w.doc_id = u.doc_id AND w.sent_at <= u.sent_at))
SELECT project_id, doc_id, doc_type, {_patched_fields_sql("(replaced_at IS NULL OR sent_at >= replaced_at)")},
       doc_version + count(update_id) AS doc_version
FROM indexed LEFT JOIN applied USING (project_id, doc_id) GROUP BY project_id, doc_id, doc_type, doc_version"""

REQUEST_OUTCOMES = f"""
WITH {REQUESTS_CTE}
SELECT request_id, if(write_no = 1 AND doc_version IS NULL, 'created', 'replaced') AS outcome, doc_id,
       coalesce(doc_version, 0) + write_no AS doc_version
FROM writes LEFT JOIN papers USING (project_id, doc_id)
UNION ALL SELECT request_id, reason, NULL, NULL FROM requests WHERE reason IS NOT NULL"""

FIELD_TYPES = f"""
WITH {REQUESTS_CTE},
seen AS (
    SELECT project_id, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(f.type) END AS json_type,
           count(*) AS requests
    FROM writes, json_each(doc) f GROUP BY ALL)
SELECT *, count(*) FILTER (json_type != 'null') OVER (PARTITION BY project_id, field_name) > 1 AS conflicting
FROM seen"""

CHANGED_FREQUENCIES = f"""
WITH {REQUESTS_CTE},
held AS (
    SELECT project_id, unnest(list_distinct({words("body")})) AS term, is_after
    FROM (SELECT project_id, body, false AS is_after FROM papers UNION ALL SELECT project_id, body, true FROM indexed))
SELECT project_id, term, count(*) FILTER (NOT is_after) AS df_before, count(*) FILTER (is_after) AS df_after
FROM held GROUP BY project_id, term HAVING df_before != df_after"""

FETCHED_DOCUMENTS = """
SELECT lookup_id, doc_version IS NOT NULL AS found, doc_type, title, body, lang, cluster_no, doc_version
FROM doc_lookups LEFT JOIN papers USING (project_id, doc_id)"""

VERSIONS_AS_OF_LOOKUP = f"""
WITH {REQUESTS_CTE}
SELECT lookup_id, coalesce(write_no, p.doc_version) IS NOT NULL AS found, request_id,
       if(request_id IS NULL, p.title, w.title) AS title,
       coalesce(p.doc_version + write_no, p.doc_version, write_no) AS doc_version
FROM doc_lookups l
LEFT JOIN papers p ON p.project_id = l.project_id AND p.doc_id = l.doc_id
LEFT JOIN writes w ON w.project_id = l.project_id AND w.doc_id = l.doc_id AND sent_at <= asked_at
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY write_no DESC) = 1"""

KEYWORD_MATCHES = f"""
WITH {REQUESTS_CTE},
uses AS (SELECT project_id, doc_id, unnest({words("concat_ws(' ', title, body)")}) AS term FROM indexed),
counts AS (SELECT *, count(*) AS tf FROM uses GROUP BY ALL),
projects AS (SELECT project_id, count(DISTINCT doc_id) AS m, count(*) / m AS mean_length FROM uses GROUP BY project_id),
postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY project_id, doc_id) AS length,
           count(*) OVER (PARTITION BY project_id, term) AS df
    FROM counts JOIN projects USING (project_id)),
asked AS (SELECT DISTINCT search_id, unnest({words("query_text")}) AS term FROM search_queries),
scores AS (
    SELECT search_id, project_id, doc_id,
           sum(ln(1 + (m - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM postings JOIN asked USING (term) GROUP BY ALL)
SELECT search_id, project_id,
       (row_number() OVER (PARTITION BY search_id, project_id ORDER BY round(score, 9) DESC, doc_id))::integer AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""

VISIBLE_PROJECT_TOTALS = f"""
WITH {REQUESTS_CTE},
busiest AS (SELECT project_id FROM writes GROUP BY ALL ORDER BY count(*) DESC, project_id LIMIT 1),
stages AS (SELECT unnest(['pending', 'partial', 'refreshed']) AS stage),
versions AS (
    SELECT false AS is_new, project_id, doc_id, doc_version FROM papers
    UNION ALL SELECT true, project_id, doc_id, doc_version FROM indexed),
shown AS (
    SELECT * FROM stages, versions
    WHERE is_new = (stage = 'refreshed' OR stage = 'partial' AND project_id IN (FROM busiest))),
counted AS (
    SELECT stage, project_id, 1 AS document, doc_version, 0 AS assignment, 0 AS orphan FROM shown
    UNION ALL
    SELECT stage, project_id, 0, 0, 1, (doc_version IS NULL)::integer
    FROM (SELECT * FROM stages, clusters WHERE stage = 'refreshed' OR run_no <= 1)
    LEFT JOIN shown USING (stage, project_id, doc_id))
SELECT stage, project_id, sum(document)::bigint AS documents, sum(doc_version)::bigint AS version_sum,
       sum(assignment)::bigint AS assignments, sum(orphan)::bigint AS orphans
FROM counted WHERE project_id IS NOT NULL GROUP BY ALL"""
