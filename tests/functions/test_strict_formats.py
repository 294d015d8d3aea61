"""Tests for strict CSV and JSON parsing. All inputs are synthetic, and most are intentionally malformed."""

import csv
import io
import json
import random

import pytest

from tests.support import evaluate_column_function
from trackmill.functions.strict_csv import parse_csv_fields
from trackmill.functions.strict_json import (
    ALLOW_DUPLICATE_KEYS_SETTINGS,
    with_json_fields,
    with_json_object,
)
from trackmill.session import scoped_settings


def split_csv(spark, lines):
    return evaluate_column_function(
        spark, lambda line: parse_csv_fields(line, ["a", "b", "c"]), lines
    )


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        {name: "".join(rng.choices('x ,"\\\n🙂', k=rng.randrange(5))) for name in "abc"}
        for _ in range(300)
    ]
    records.append({"a": 'x"' * 200_000, "b": "", "c": "y" * 200_000})
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record.values())
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert split_csv(spark, lines) == records


def test_parse_csv_fields_rejects_wrong_field_count_and_invalid_quoting(spark):
    lines = [
        "a,b",
        "a,b,c,",
        'a,b,"c',
        'a,b"x,c',
        'a,"b"x,c',
        'a, "b",c',
        'a,"b\\"",c',
        'a,"b,c"',
        None,
    ]
    assert split_csv(spark, lines) == [None] * len(lines)


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return False, None, None
    name, size = document.get("a"), document.get("b")
    return (
        True,
        name if type(name) is str else None,
        size if type(size) is int and size < 2**31 else None,
    )


def parse_with_spark(spark, texts):
    with scoped_settings(spark, ALLOW_DUPLICATE_KEYS_SETTINGS):
        df = spark.createDataFrame(list(enumerate(texts)), "place INT, text STRING")
        parsed_df = with_json_fields(
            df, "text", "valid", {"name": ("a", str), "size": ("b", int)}
        )
        return [
            tuple(row)
            for row in parsed_df.orderBy("place")
            .select("valid", "name", "size")
            .collect()
        ]


@pytest.mark.parametrize(
    "extra", ["", f'"beyond_a_limit": {"1" * 1001}, '], ids=["in_spark", "in_python"]
)
def test_json_parsing_matches_python_on_malformed_documents(spark, extra):
    rng = random.Random(0)
    valid_texts = [
        '{"a": "x\\n\\u00e9", "b": 2}',
        '{"b": 2.0, "a": 7, "c": [{"a": null}], "a": "", "b": 214748364}',
    ]
    fragments = [
        "",
        "",
        " ",
        "\n",
        "\f",
        "\x00",
        "\ufeff",
        "NaN",
        "true",
        "/**/",
        ",{}",
        *"{}[],:\"'\\01.e-+",
    ]
    texts = [
        None,
        "",
        *valid_texts,
        *(text + fragment for text in valid_texts for fragment in fragments),
    ]
    for _ in range(3000):
        text = rng.choice(valid_texts)
        position = rng.randrange(len(text) + 1)
        texts.append(
            text[:position]
            + rng.choice(fragments)
            + text[position + rng.randrange(2) :]
        )
    texts = [text and text.replace("{", "{" + extra, 1) for text in texts]
    assert dict(zip(texts, parse_with_spark(spark, texts))) == {
        text: parse_with_python(text) for text in texts
    }


def test_json_parsing_validates_deeply_nested_documents(spark):
    inner_values = ['{"]": 1}', "1,", "1}", "[1", "[] []", '"']
    texts = [
        f'{{"deep": {"[" * 100_000}{value}{"]" * 100_000}, "a": "x", "b": 7}}'
        for value in inner_values
    ]
    assert (
        parse_with_spark(spark, texts) == [(True, "x", 7)] + [(False, None, None)] * 5
    )


def test_json_parsing_requires_allow_duplicate_keys_setting(spark):
    with pytest.raises(RuntimeError, match="allowDuplicateKeys"):
        with_json_object(spark.sql("SELECT '{}' AS text"), "text", "doc")
