"""Input table definitions and their declared schemas. All timestamps are UTC instants."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.sources.files import Folder
from topicmill.sources.snapshots import SnapshotTable

# Below this many bytes per core, a table may have far fewer Parquet row groups than there are cores.
REPARTITION_THRESHOLD_BYTES = 32 << 20

# Locations with this prefix refer to a table or view in the session catalog.
CATALOG_TABLE_PREFIX = "table:"


class SchemaMismatchError(ValueError):
    """Raised when stored data does not match its declared schema."""


@dataclass(frozen=True)
class Table:
    """An input table definition. ``key`` is the logical key; log tables may contain duplicates of it."""

    name: str
    columns: str
    key: tuple[str, ...]

    def location(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(
        self, spark: SparkSession, data_dir: str, spread: bool = False
    ) -> DataFrame:
        """Read the table from its default location under ``data_dir``."""
        return self.read(spark, self.location(data_dir), spread=spread)

    def read(
        self,
        spark: SparkSession,
        location: str,
        other_columns: Literal["drop", "keep", "refuse"] = "drop",
        spread: bool = False,
    ) -> DataFrame:
        """Read plain Parquet, the latest published snapshot or ``table:<name>``, and validate its schema.

        Set ``spread`` for expensive per-row processing: a table too small for its scan to use every
        core is repartitioned by key. Larger tables are never repartitioned.
        """
        if location.startswith(CATALOG_TABLE_PREFIX):
            return self._read_named(
                spark.table(location.removeprefix(CATALOG_TABLE_PREFIX)),
                location,
                other_columns,
            )
        snapshot_table = SnapshotTable(spark, location)
        snapshot = snapshot_table.latest()
        source_df = (
            snapshot_table.read(snapshot) if snapshot else spark.read.parquet(location)
        )
        schema = self._checked(source_df.schema, location, other_columns)
        df = (
            source_df.select(schema.names)
            if snapshot
            else spark.read.schema(schema).parquet(location)
        )
        num_cores = spark.sparkContext.defaultParallelism
        if (
            spread
            and Folder(spark, location).total_bytes()
            < num_cores * REPARTITION_THRESHOLD_BYTES
        ):
            return df.repartition(num_cores, *self.key)
        return df

    def stream(self, spark: SparkSession, inbox: str) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files in ``inbox`` and its subdirectories."""
        return (
            spark.readStream.schema(self.columns)
            .option("recursiveFileLookup", True)
            .parquet(inbox)
        )

    def _read_named(
        self, source_df: DataFrame, location: str, other_columns: str
    ) -> DataFrame:
        schema = self._checked(source_df.schema, location, other_columns)
        actual_types = dict(source_df.dtypes)
        timestamp_cols = (
            field.name
            for field in schema
            if field.dataType.simpleString() == "timestamp"
        )
        utc_casts = {
            name: F.expr(f"timestamp(string({name}) || 'Z')")
            for name in timestamp_cols
            if actual_types[name] != "timestamp"
        }
        return source_df.select(schema.names).withColumns(utc_casts)

    def _checked(
        self, actual_schema: StructType, location: str, other_columns: str
    ) -> StructType:
        expected_schema = StructType.fromDDL(self.columns)
        actual_types = {
            field.name: field.dataType.simpleString().replace(
                "timestamp_ntz", "timestamp"
            )
            for field in actual_schema
        }
        extra_fields = [
            field for field in actual_schema if field.name not in expected_schema.names
        ]
        errors = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in expected_schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if other_columns == "refuse":
            errors += [f"{field.name} is not declared" for field in extra_fields]
        if errors:
            raise SchemaMismatchError(
                f"{location} is not a {self.name} table: {'; '.join(errors)}"
            )
        return (
            StructType(expected_schema.fields + extra_fields)
            if other_columns == "keep"
            else expected_schema
        )


POST_FILES = Table(
    "post_files",
    "file_path string, folder string, modified_at timestamp, raw_text string",
    ("file_path",),
)
PAPERS = Table(
    "papers",
    "doc_id string, project_id string, doc_type string, title string, body string, lang string, "
    "cluster_no int, doc_version bigint, indexed_at timestamp",
    ("project_id", "doc_id"),
)
INDEX_REQUESTS = Table(
    "index_requests",
    "request_id bigint, project_id string, doc_json string, sent_at timestamp, received_at timestamp",
    ("request_id",),
)
UPDATE_REQUESTS = Table(
    "update_requests",
    "update_id bigint, project_id string, doc_id string, patch_json string, sent_at timestamp, received_at timestamp",
    ("update_id",),
)
DOC_LOOKUPS = Table(
    "doc_lookups",
    "lookup_id bigint, project_id string, doc_id string, asked_at timestamp",
    ("lookup_id",),
)
CLUSTERS = Table(
    "clusters",
    "doc_id string, project_id string, run_no int, cluster_no int, assigned_at timestamp",
    ("project_id", "doc_id", "run_no"),
)
TOKEN_ROWS = Table(
    "token_rows",
    "sentence_id bigint, label bigint, lang string, raw_tokens array<string>",
    ("sentence_id",),
)
STOP_WORDS = Table("stop_words", "word string", ("word",))
WORD_LISTS = Table(
    "word_lists", "list_id bigint, lang string, words array<string>", ("list_id",)
)
FEATURE_VECTORS = Table(
    "feature_vectors",
    "vector_id bigint, label int, features array<double>, created_at timestamp",
    ("vector_id",),
)
PROBE_VECTORS = Table(
    "probe_vectors", "probe_id bigint, features array<double>", ("probe_id",)
)
SEARCH_QUERIES = Table(
    "search_queries", "search_id bigint, query_text string", ("search_id",)
)
DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    ("doc_id",),
)

# The dimension that feature and probe vectors must have to be comparable.
VECTOR_LENGTH = 32


def fingerprint(*dfs: DataFrame) -> str:
    """Return a hash that changes whenever an input file of ``dfs`` changes. Only file metadata is read."""
    input_file_lists = (df.inputFiles() for df in dfs)
    files_df = (
        dfs[0]
        .sparkSession.read.format("binaryFile")
        .load([unquote(uri) for uri in set().union(*input_file_lists)])
    )
    return files_df.selectExpr(
        "lpad(lower(hex(bit_xor(xxhash64(path, length, modificationTime)))), 16, '0')"
    ).first()[0]
