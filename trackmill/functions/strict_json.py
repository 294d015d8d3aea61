"""Strict parsing of JSON objects. Unlike `from_json`, VARIANT values distinguish between 2, 2.0 and "2"."""

import json
import re
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    schema_of_variant,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from trackmill.runtime.shipping import distribute_package

# With this setting a duplicate key takes its last value; without it an object with duplicate keys fails to parse.
ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Reader and writer options that preserve microseconds, null fields and very long strings, which Spark drops by default.
LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
    "maxStringLen": str(2**31 - 1),
}

# Spark's parser limits nesting depth and the length of numbers, keys and strings. Shorter input cannot hit these limits.
MIN_FALLBACK_LENGTH = 1000
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def with_json_fields(
    df: DataFrame,
    source_col: str,
    flag_col: str,
    fields: Mapping[str, tuple[str, type]],
) -> DataFrame:
    """Extract `fields` as columns and add `flag_col`, which is true if `source_col` is exactly one JSON object.

    `fields` maps each column name to a dotted path and a type (`str` or `int`). A field is null unless its value has
    that JSON type. Long strings that Spark rejects fall back to a Python UDF without Spark's parser limits. The
    fallback is a separate branch, so `df` is scanned twice. The DataFrame must be both built and executed with
    `ALLOW_DUPLICATE_KEYS_SETTINGS`.
    """
    arrow_types = {str: pa.string(), int: pa.int32()}
    extractors = {str: json_string, int: json_int}
    result_type = pa.struct(
        {name: arrow_types[field_type] for name, (_, field_type) in fields.items()}
    )

    @arrow_udf(from_arrow_type(result_type))
    def parse_in_python(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_json_fields(text, fields) for text in texts.to_pylist()],
            result_type,
        )

    distribute_package(df.sparkSession)
    is_long = coalesce(length(source_col), lit(0)) >= MIN_FALLBACK_LENGTH
    is_object = isnotnull("_document")
    field_exprs = {
        name: extractors[field_type]("_document", f"$.{path}")
        for name, (path, field_type) in fields.items()
    }
    native_df = (
        with_json_object(df, source_col, "_document")
        .where(is_object | ~is_long)
        .withColumns(field_exprs)
    )
    fallback_df = (
        with_json_object(df.where(is_long), source_col, "_document")
        .where(~is_object)
        .withColumn(
            "_document",
            parse_in_python.asNondeterministic()(try_validate_utf8(source_col)),
        )
        .withColumns({name: col("_document")[name] for name in fields})
    )
    native_df, fallback_df = (
        branch_df.withColumn(flag_col, is_object).drop("_document")
        for branch_df in (native_df, fallback_df)
    )
    return native_df.unionByName(fallback_df)


def with_json_object(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Parse `source_col` into the VARIANT column `target_col`, which is null unless the input is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped
    in an array with its own hash appended as a sentinel. The object is accepted only if the sentinel is parsed
    as the second element.

    The DataFrame must be both built and executed with `ALLOW_DUPLICATE_KEYS_SETTINGS`.
    """
    if any(
        df.sparkSession.conf.get(name) != value
        for name, value in ALLOW_DUPLICATE_KEYS_SETTINGS.items()
    ):
        raise RuntimeError(
            f"reading JSON objects needs the session settings {ALLOW_DUPLICATE_KEYS_SETTINGS}"
        )
    text = col(source_col)
    sentinel = xxhash64(text).cast("string")
    parsed_array = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_object = text.rlike(r"\A\s*\{") & (
        try_variant_get(target_col, "$[1]", "string") == sentinel
    )
    # explode blocks predicate pushdown, so downstream filters reuse the parsed value instead of parsing again.
    parsed_df = df.withColumn(target_col, explode(array(parsed_array)))
    return parsed_df.withColumn(
        target_col, when(is_object, try_variant_get(target_col, "$[0]", "variant"))
    )


def json_string(document: Column | str, path: str) -> Column:
    """Return the value at `path` if it is a JSON string, otherwise null."""
    return _extract_typed_value(document, path, "STRING", "string")


def json_int(document: Column | str, path: str) -> Column:
    """Return the value at `path` if it is a JSON integer that fits in 32 bits, otherwise null."""
    return _extract_typed_value(document, path, "BIGINT", "int")


def _extract_typed_value(
    document: Column | str, path: str, json_type: str, spark_type: str
) -> Column:
    value = try_variant_get(document, path, "variant")
    return when(schema_of_variant(value) == json_type, value.try_cast(spark_type))


def _parse_json_fields(
    text: str, fields: Mapping[str, tuple[str, type]]
) -> dict | None:
    """Extract `fields` with the same semantics as Spark, or return None if `text` is not exactly one JSON object."""
    try:
        document = _loads(
            _prune_nested_json(
                text, 1 + max(path.count(".") for path, _ in fields.values())
            )
        )
    except ValueError:
        return None

    def extract_value(path: str, field_type: type) -> str | int | None:
        value = document
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        if type(value) is not field_type:
            return None
        return value.encode(errors="replace").decode() if field_type is str else value

    return (
        {name: extract_value(*field) for name, field in fields.items()}
        if isinstance(document, dict)
        else None
    )


def _prune_nested_json(text: str, max_depth: int) -> str:
    """Validate each array or object deeper than `max_depth` and replace it with `[]` to avoid deep recursion."""
    stack, position = [[]], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if text[match.start()] in "[{":
            stack[-1].append(text[position : match.start()])
            stack.append([])
            position = match.start()
        elif text[match.start()] in "]}" and len(stack) > 1:
            container = "".join([*stack.pop(), text[position : match.end()]])
            if len(stack) > max_depth:
                _loads(container)
                container = "[]"
            stack[-1].append(container)
            position = match.end()
    if len(stack) > 1:
        raise ValueError("a list or an object is not closed")
    return "".join([*stack[0], text[position:]])


def _loads(text: str):
    """Parse strict JSON. Integers outside the 32-bit range become None."""

    def parse_int32(digits: str) -> int | None:
        return (
            int(digits)
            if len(digits) <= 11 and -(2**31) <= int(digits) < 2**31
            else None
        )

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=parse_int32, parse_constant=reject_constant)
