"""Strictly typed field accessors for schemaless JSON. Arguments are column and field names."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_json_object(json_col: str) -> Column:
    """Parse ``json_col`` into a map of top-level fields, or null unless it is exactly one well-formed JSON object.

    Spark's parser stops after the first value and ignores the rest, so the input is embedded in a
    wrapper object to make trailing content a parse error. A sentinel key after it, derived from a hash
    of the input, verifies that the input did not close the wrapper early.
    """
    sentinel_key = f"CAST(xxhash64({json_col}) AS string)"
    wrapper = f"""try_parse_json(concat('{{"value', {sentinel_key}, '":', {json_col}, ',"', {sentinel_key}, '":0}}'))"""
    return F.expr(
        f"""transform(
        array(try_cast({wrapper} AS map<string, variant>)),
        members -> IF(size(members) = 2 AND map_contains_key(members, {sentinel_key}),
                      try_cast(members['value' || {sentinel_key}] AS map<string, variant>), NULL))[0]"""
    )


def _json_type(value: str) -> str:
    return f"""CASE regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0)
        WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'DECIMAL' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'VOID' THEN 'null' END"""


def field_types(fields: str) -> Column:
    """Return each field's name and type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return F.expr(
        f"map_entries(transform_values({fields}, (name, value) -> {_json_type('value')}))"
    )


def _typed_field_sql(fields: str, name: str, spark_type: str) -> str:
    return f"IF(schema_of_variant({fields}['{name}']) = '{spark_type}', {fields}['{name}'], NULL)"


def object_field(fields: str, name: str) -> Column:
    """Return the field as a map if it is a JSON object, otherwise null."""
    return F.expr(f"try_cast({fields}['{name}'] AS map<string, variant>)")


def string_field(fields: str, name: str) -> Column:
    """Return the field if it is a JSON string, otherwise null."""
    return F.expr(f"CAST({_typed_field_sql(fields, name, 'STRING')} AS string)")


def int_field(fields: str, name: str) -> Column:
    """Return the field if it is a JSON integer that fits in 32 bits, otherwise null."""
    return F.expr(f"try_cast({_typed_field_sql(fields, name, 'BIGINT')} AS int)")


def is_null_field(fields: str, name: str) -> Column:
    """Check whether the field is present and set to JSON ``null``."""
    return F.expr(f"is_variant_null({fields}['{name}'])")


def integer_text(json_col: str, fields: str, name: str) -> Column:
    """Return the field as a string if it is a JSON integer of any size, otherwise null."""
    bigint_text = F.expr(f"CAST({_typed_field_sql(fields, name, 'BIGINT')} AS string)")
    # Beyond 64 bits the variant type does not distinguish integers from other numbers, so check the raw JSON.
    digits = F.regexp_substr(
        F.get_json_object(json_col, f"$.{name}"), F.lit(r"^-?\d+$")
    )
    is_number = F.expr(_json_type(f"{fields}['{name}']")) == "number"
    return F.coalesce(bigint_text, F.when(is_number, digits))
