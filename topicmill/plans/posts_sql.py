"""DuckDB SQL for the queries on the structure of the post corpus."""

from topicmill.plans.common_sql import HEADERS_CTE

ACCEPTED_POSTS = f"""
WITH {HEADERS_CTE}
SELECT file_path, regexp_extract(file_path, '^(.*)/', 1) AS folder,
       regexp_extract(file_path, '[0-9]+$')::bigint AS post_id,
       message_id, h['subject'] AS subject, h['from'] AS sender, h['newsgroups'] AS newsgroups, body
FROM copies WHERE regexp_matches(file_path, '/[0-9]{{1,18}}$')"""

POST_HEADERS = f"WITH {HEADERS_CTE} SELECT * FROM headers"

POSTING_TIMES = rf"""
WITH {HEADERS_CTE},
zones(zone, hours) AS (VALUES
    ('gmt', 0), ('ut', 0), ('utc', 0), ('est', -5), ('edt', -4), ('cst', -6), ('cdt', -5),
    ('mst', -7), ('mdt', -6), ('pst', -8), ('pdt', -7)),
parts AS (
    SELECT file_path, h['date'] AS stated, unnest(regexp_extract(
        regexp_replace(lower(h['date']), ' +', ' ', 'g'),
        '^(?:\p{{L}}+, ?)?(\d\d?) ([a-z]{{3}}) (\d{{4}}|\d\d) (\d\d:\d\d)(:\d\d)?(?: ([^ ]+).*)?$',
        ['d', 'm', 'y', 'clock', 's', 'zone']))
    FROM parsed),
times AS (
    SELECT file_path, stated,
           try_strptime(
               concat_ws(' ', d, m, if(len(y) = 4, '', if(y < '50', '20', '19')) || y, clock || if(s = '', ':00', s)),
               '%d %b %Y %H:%M:%S') AS local_time,
           coalesce(hours * 60, CASE WHEN regexp_full_match(zone, '[+-]\d{{4}}')
               THEN if(zone[1] = '-', -1, 1) * (zone[2:3]::integer * 60 + zone[4:5]::integer) END) AS east
    FROM parts LEFT JOIN zones USING (zone))
SELECT file_path,
       CASE WHEN stated IS NULL THEN 'missing' WHEN local_time IS NULL THEN 'invalid'
            WHEN east IS NULL THEN 'zone_assumed' ELSE 'ok' END AS status,
       local_time - to_minutes(coalesce(east, 0)) AS posted_at
FROM times"""

MESSAGE_COPIES = f"""
WITH {HEADERS_CTE}
SELECT message_id, arg_min(file_path, copy_no) AS kept_path, count(*) AS files,
       string_agg(DISTINCT folder, ',' ORDER BY folder) AS folders, count(DISTINCT raw_text) = 1 AS identical
FROM copies GROUP BY message_id"""

FOLDER_PROFILE = rf"""
WITH {HEADERS_CTE}
SELECT folder, count(*) AS files, sum(strlen(raw_text))::bigint AS total_bytes, max(strlen(raw_text)) AS max_bytes,
       count(*) FILTER (gap IS NULL) AS unsplit,
       count(*) FILTER (regexp_full_match(body, '[ \t\n]*')) AS blank_bodies,
       count(*) FILTER (list_unique(list_transform(
           string_split(h['newsgroups'], ','), lambda name: nullif(trim(name, ' '), ''))) > 1) AS crossposts,
       count(*) FILTER (regexp_full_match(h['lines'], '[0-9]{{1,9}}')
           AND try_cast(h['lines'] AS integer) != len(string_split(body, chr(10))) - 1) AS wrong_lines
FROM parsed GROUP BY folder"""

THREAD_ROOTS = f"""
WITH RECURSIVE {HEADERS_CTE},
messages AS (SELECT message_id, regexp_extract_all(h['references'], '<[^>]*>') AS cited FROM copies WHERE copy_no = 1),
citations AS (SELECT message_id, unnest(cited) AS cited_id, generate_subscripts(cited, 1) AS pos FROM messages),
parents AS (
    SELECT message_id, arg_max(cited_id, pos) AS parent_id FROM citations
    WHERE cited_id != message_id AND cited_id IN (SELECT message_id FROM messages) GROUP BY ALL),
descent AS (
    SELECT message_id, message_id AS root_id, 0::bigint AS depth FROM messages ANTI JOIN parents USING (message_id)
    UNION ALL
    SELECT p.message_id, d.root_id, d.depth + 1 FROM descent d JOIN parents p ON p.parent_id = d.message_id)
SELECT message_id, parent_id, root_id, depth
FROM messages LEFT JOIN parents USING (message_id) LEFT JOIN descent USING (message_id)"""
