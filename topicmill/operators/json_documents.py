"""Deep-merge partial updates into JSON documents, and flatten documents into leaf values.

Objects are merged key by key; any other new value replaces the old one. Each update is exploded into one row per
path, and Spark keeps the latest row for each, so a task gets one row per document path regardless of the update count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from topicmill.functions import json_fields
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.index_writes import JSON_FIELD_NAMES, extract_document_fields
from topicmill.operators.papers import PAPER_KEY

_NODES_TYPE = "array<struct<path array<string>, value string>>"
_LEAVES_TYPE = "array<struct<path string, json_type string, text_value string, number_value double>>"


class _RawJson(str):
    """An already serialized JSON fragment, as opposed to a string value."""


class _RawNumber(_RawJson):
    """A JSON number kept as its source text, so that it round-trips without losing precision."""


def apply_patches(index: DataFrame, parsed_updates: DataFrame) -> DataFrame:
    """Deep-merge the output of ``parse_updates`` into the index. A null ``doc_json`` is first built from the columns."""
    valid_updates = parsed_updates.where("reason IS NULL")
    nodes = _make_arrow_udf(
        lambda patch: list(_iter_nodes(_parse_json(patch)["doc"])), _NODES_TYPE
    )("patch_json")
    edits = (
        valid_updates.where("survives")
        .select(
            *PAPER_KEY,
            F.expr("array(unix_micros(sent_at), update_id) AS at"),
            F.inline(nodes),
        )
        .groupBy(*PAPER_KEY, "path")
        .agg(
            F.expr("max(struct(at, value)) AS last"),
            F.expr("max(IF(value IS NULL, NULL, at)) AS replaced_at"),
        )
        .groupBy(PAPER_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(path, last.at, last.value, replaced_at))) AS _edits"
            )
        )
    )
    update_stats = valid_updates.groupBy(PAPER_KEY).agg(
        F.expr("count(*) AS _updates"), F.expr("max(sent_at) AS _updated_at")
    )
    fallback_json = F.to_json(
        F.struct(
            F.col("doc_id").alias("id"),
            *(F.col(c).alias(n) for c, n in JSON_FIELD_NAMES.items()),
        )
    )
    documents = index.join(
        update_stats.join(edits, PAPER_KEY, "left"), PAPER_KEY, "left"
    )
    documents = documents.withColumn("doc_json", F.coalesce("doc_json", fallback_json))
    patched_json = _make_arrow_udf(_merge_edits, "string")(
        F.expr("IF(_edits IS NULL, NULL, doc_json)"), "_edits"
    )
    merged = with_pushdown_barrier(
        documents, "doc_json", F.coalesce(patched_json, "doc_json")
    )
    columns = extract_document_fields("_fields") | {
        "doc_version": F.expr("doc_version + coalesce(_updates, 0)"),
        "indexed_at": F.greatest("indexed_at", "_updated_at"),
    }
    reparsed = with_pushdown_barrier(
        merged, "_fields", json_fields.parse_json_object("doc_json")
    )
    return reparsed.withColumns(columns).select(index.columns)


def leaves(json_col: str) -> Column:
    """Return the scalars, nulls and empty containers of a JSON column, each with its JSON Pointer, type and value."""
    return _make_arrow_udf(
        lambda text: list(_iter_leaves(_parse_json(text))), _LEAVES_TYPE
    )(json_col)


def _make_arrow_udf(row_func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``row_func`` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(row_func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply_to_batch, return_type)


def _parse_json(text: str) -> Any:
    return json.loads(text, parse_int=_RawNumber, parse_float=_RawNumber)


def _serialize_json(value: Any) -> str:
    """Serialize ``value`` to JSON. Iterative, like the other traversals, as nesting may exceed the recursion limit."""
    fragments, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict | list) and value:
            is_object, tokens = isinstance(value, dict), []
            for key, child in _get_children(value):
                prefix = "," if tokens else "{" if is_object else "["
                tokens += [
                    _RawJson(prefix),
                    *((key, _RawJson(":")) if is_object else ()),
                    child,
                ]
            stack += [_RawJson("}" if is_object else "]"), *reversed(tokens)]
        else:
            fragments.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return _sanitize_surrogates("".join(fragments))


def _get_children(container: dict | list) -> list[tuple[str | int, Any]]:
    return list(
        container.items() if isinstance(container, dict) else enumerate(container)
    )


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _iter_nodes(document: dict) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """Yield every path in an object with its serialized value, or None if the value is a nested object."""
    stack = [((), document)]
    while stack:
        path, obj = stack.pop()
        for key, value in obj.items():
            child_path = *path, _sanitize_surrogates(key)
            yield child_path, (
                None if isinstance(value, dict) else _serialize_json(value)
            )
            if isinstance(value, dict):
                stack.append((child_path, value))


def _merge_edits(text: str | None, edits: list[dict] | None) -> str | None:
    """Apply ``edits``, which must be sorted parents first, skipping any whose ancestor was replaced later."""
    if text is None:
        return None
    document = _parse_json(text)
    objects_by_path = {(): (document, [])}
    for edit in edits:
        *parent_path, key = edit["path"]
        parent, cleared_at = objects_by_path.get(tuple(parent_path), (None, None))
        if parent is None or edit["at"] < cleared_at:
            continue
        if edit["value"] is not None:
            parent[key] = _parse_json(edit["value"])
            continue
        if edit["replaced_at"] or not isinstance(parent.get(key), dict):
            parent[key] = {}
        objects_by_path[*parent_path, key] = parent[key], max(
            cleared_at, edit["replaced_at"] or []
        )
    return _serialize_json(document)


def _iter_leaves(document: Any) -> Iterator[tuple[str, str, str | None, float | None]]:
    stack = [("", document)]
    while stack:
        pointer, value = stack.pop()
        match value:
            case dict() | list() if value:
                for key, child in reversed(_get_children(value)):
                    stack.append(
                        (
                            f"{pointer}/{_sanitize_surrogates(str(key)).replace('~', '~0').replace('/', '~1')}",
                            child,
                        )
                    )
            case dict() | list():
                yield pointer, (
                    "object" if isinstance(value, dict) else "array"
                ), None, None
            case _RawNumber():
                yield pointer, "number", None, float(value)
            case str():
                yield pointer, "string", _sanitize_surrogates(value), None
            case bool():
                yield pointer, "boolean", json.dumps(value), None
            case None:
                yield pointer, "null", None, None
