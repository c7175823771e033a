"""Merged JSON documents match a sequential replay of the index and update request logs."""

import json
import random

from tests import awkward_rows
from tests.support import (
    Dataset,
    assert_same_rows,
    collect_rows,
    count_snapshot_versions,
    write_tables,
)
from topicmill.jobs import index as jobs
from topicmill.plans import index

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def merged(base, patch):
    if isinstance(base, dict) and isinstance(patch, dict):
        return base | {
            name: merged(base.get(name), value) for name, value in patch.items()
        }
    return patch


def replay_requests(data):
    documents = {}
    for paper in data.table("papers"):
        fields = dict(
            id=paper.doc_id,
            title=paper.title,
            body=paper.body,
            lang=paper.lang,
            cluster=paper.cluster_no,
        )
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        documents[paper.project_id, paper.doc_id] = non_null_fields, paper.doc_version
    requests = [
        (row.sent_at, kind, row)
        for kind in ("index", "update")
        for row in set(data.table(f"{kind}_requests"))
    ]
    for _, kind, row in sorted(requests):
        if kind == "index":
            document = parse_json_object(row.doc_json)
            if (
                row.project_id is not None
                and type(document.get("id")) in (str, int)
                and document["id"] != ""
            ):
                key = row.project_id, str(document["id"])
                documents[key] = document, documents.get(key, (None, 0))[1] + 1
        elif (
            isinstance(patch := parse_json_object(row.patch_json).get("doc"), dict)
            and row[1:3] in documents
        ):
            document, version = documents[row[1:3]]
            documents[row[1:3]] = merged(document, patch), version + 1
    return documents


def leaves(value, path=""):
    if isinstance(value, dict | list) and value:
        children = value.items() if isinstance(value, dict) else enumerate(value)
        escaped = (
            (str(name).replace("~", "~0").replace("/", "~1"), child)
            for name, child in children
        )
        return [
            leaf for name, child in escaped for leaf in leaves(child, f"{path}/{name}")
        ]
    json_type = JSON_TYPES.get(type(value), "number")
    text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
    return [(path, json_type, text, float(value) if json_type == "number" else None)]


def check_fetched_leaves(data):
    documents, expected = replay_requests(data), []
    for lookup in data.table("doc_lookups"):
        document, version = documents.get(
            (lookup.project_id, lookup.doc_id), (None, None)
        )
        doc_leaves = leaves(document) if document else [("", None, None, None)]
        expected += [(lookup.lookup_id, *leaf, version) for leaf in doc_leaves]
    assert_same_rows(data.run(index.fetch_merged_documents_job), expected)


def test_fetched_leaves_match_sequential_replay(data):
    check_fetched_leaves(data)


def test_nested_updates_handle_arbitrary_type_changes(spark, tmp_path):
    def random_object(depth):
        leaf_values = [None, 1.5, True, "é", [], [{"a": 10**30}]]
        keys = rng.sample(["a", "b/~", ""], rng.randrange(3))
        return {
            key: (
                random_object(depth - 1)
                if depth and rng.random() < 0.7
                else rng.choice(leaf_values)
            )
            for key in keys
        }

    rng = random.Random(0)
    requests = [
        awkward_rows.make_index_request(
            n, "p", {"id": n} | random_object(3), rng.randrange(3)
        )
        for n in range(60)
    ]
    requests.append(
        awkward_rows.make_index_request(
            60, "p", '{"id": 1, "id": 60, "v": {"x": 1, "x": 2}}', 0
        )
    )
    updates = [
        awkward_rows.update(n, "p", str(n % 60), random_object(3), rng.randrange(8))
        for n in range(600)
    ]
    updates.append(
        awkward_rows.update(
            600, "p", "60", '{"doc": 1, "doc": {"id": null, "w": 1, "w": 3}}', 1
        )
    )
    lookups = [(n, "p", str(n), awkward_rows.START) for n in range(62)]
    tables = write_tables(
        tmp_path,
        papers=[],
        index_requests=requests,
        update_requests=updates,
        doc_lookups=lookups,
    )
    check_fetched_leaves(Dataset(spark, tables))


def test_merge_is_idempotent_and_columns_match_json(spark, awkward, output):
    log_paths = awkward.location("index_requests"), awkward.location("update_requests")
    for source in awkward.location("papers"), f"{output}/index":
        stored_rows = collect_rows(
            jobs.merge_documents(spark, source, *log_paths, output)
        )
    assert count_snapshot_versions(spark, f"{output}/index") == 1
    for row in stored_rows:
        title = json.loads(row.doc_json).get("title")
        assert row.title == (title if isinstance(title, str) else None)


def test_updates_near_max_json_nesting_depth(spark, tmp_path):
    values = {
        "array": "[" * 995 + "1" + "]" * 995,
        "object": '{"a":' * 995 + "2" + "}" * 995,
    }
    patches = (f'{{"doc": {{"{name}": {value}}}}}' for name, value in values.items())
    tables = write_tables(
        tmp_path,
        papers=[],
        index_requests=[awkward_rows.make_index_request(1, "p", {"id": 7}, 0)],
        update_requests=[
            awkward_rows.update(n, "p", "7", patch, 1)
            for n, patch in enumerate(patches)
        ],
        doc_lookups=[(1, "p", "7", awkward_rows.START)],
    )
    actual = {
        row.path: row.number_value
        for row in Dataset(spark, tables).run(index.fetch_merged_documents_job)
    }
    assert actual == {"/id": 7, "/array" + "/0" * 995: 1, "/object" + "/a" * 995: 2}
