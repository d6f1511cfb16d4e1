"""Test column functions against Python reference parsers on edge-case and random input."""

import random
import struct
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest

from mapflow.functions import casts
from mapflow.functions.columns import col, alias_columns, text_array
from mapflow.functions.naming import column_names
from mapflow.functions.rendering import render_cell, render_value, render_key
from mapflow.functions.text import WHITE_SPACE, coded, folded, trimmed
from mapflow.functions.types import TypeKind, SqlType
from tests.model import cells, files
from tests.odd_rows import BLANKS, DATES, FLOATS, NAMES, NUMBERS
from tests.support import create_df, records, settings

LENIENT_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


@pytest.fixture(
    params=[{}, LENIENT_SESSION_CONFIG], ids=["strict session", "lenient session"]
)
def session(spark, request):
    with settings(spark, request.param):
        yield spark


def random_texts(tokens, max_tokens, count=3000):
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(count)
    ]


def results(spark, texts, cast):
    df = (
        create_df(spark, "raw string", zip(texts))
        .repartition(2)
        .withColumn("text", trimmed(col("raw")))
    )
    return {
        row["raw"]: row["value"]
        for row in records(df.withColumn("value", cast(col("text"))))
    }


def test_white_space_matches_python_isspace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


@pytest.mark.parametrize(
    "function, model",
    [(trimmed, cells.trim), (folded, cells.fold), (coded, cells.code)],
)
def test_text_normalization_matches_model(spark, function, model):
    texts = [
        *BLANKS,
        *NAMES,
        *random_texts(WHITE_SPACE + "aZ\xc9\0\N{ZERO WIDTH SPACE}\N{PAPERCLIP}" * 5, 5),
    ]
    assert results(spark, texts, lambda _: function(col("raw"))) == {
        text: model(text) for text in texts
    }


@pytest.mark.parametrize(
    "cast, model", [(casts.number, cells.number), (casts.whole_number, cells.whole)]
)
def test_numeric_casts_match_model(session, cast, model):
    texts = NUMBERS + random_texts("001599..+-eE_ ", 9)
    assert results(session, texts, cast) == {text: model(text) for text in texts}


@pytest.mark.parametrize(
    "cast, model", [(casts.date, cells.day), (casts.timestamp, cells.moment)]
)
def test_date_and_timestamp_casts_match_model(session, cast, model):
    date_parts = [
        "0",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "2024",
        "1900",
        "feb",
        "MAY",
        "June",
    ]
    texts = DATES + [
        sep.join((a, b, c))
        for sep in "-/ "
        for a in date_parts
        for b in date_parts
        for c in date_parts
    ]
    assert results(session, texts, cast) == {text: model(text) for text in texts}


def test_date_cast_prefers_day_first_and_falls_back_to_month_first(spark):
    parsed = results(spark, ["03/04/2026", "12/31/2026", "31/13/2026"], casts.date)
    assert parsed == {
        "03/04/2026": date(2026, 4, 3),
        "12/31/2026": date(2026, 12, 31),
        "31/13/2026": None,
    }


def test_boolean_cast_matches_model(spark):
    texts = [*BLANKS, *cells.BOOLEANS, " YES ", "False", "on", "1.0", "2", "ye"]
    assert results(spark, texts, casts.boolean) == {
        text: cells.boolean(text) for text in texts
    }


@pytest.mark.parametrize(
    "declaration, parsed",
    [
        ("BIGINT", SqlType(TypeKind.INTEGER, "bigint")),
        ("numeric(20, 4)", SqlType(TypeKind.DECIMAL, "decimal(20,4)")),
        ("decimal(9)", SqlType(TypeKind.DECIMAL, "decimal(9,0)")),
        ("numeric(50,2)", SqlType(TypeKind.DECIMAL, "decimal(38,2)")),
        ("double  precision", SqlType(TypeKind.FLOAT, "double")),
        ("timestamp without time zone", SqlType(TypeKind.TIMESTAMP, "timestamp_ntz")),
        ("character varying(20)", SqlType(TypeKind.TEXT, "string", 20)),
        ("uuid", SqlType(TypeKind.TEXT, "string")),
    ],
)
def test_parses_sql_type_declarations(declaration, parsed):
    assert SqlType.parse(declaration) == parsed


def test_escapes_special_characters_in_literals_and_column_names(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "line\nbreak",
        "100%_",
        "\\n",
        "'); --",
        "\\%",
        "/*",
    ]
    assert spark.range(1).select(text_array(texts)).first()[0] == texts
    assert spark.range(1).select(*alias_columns({"a`b.c d": 1})).select(
        col("a`b.c d")
    ).columns == ["a`b.c d"]


def test_column_names_are_normalized_and_deduplicated(spark):
    rng = random.Random(3)
    tokens = [
        None,
        "a",
        "A",
        "a_2",
        "$",
        "userId",
        "9",
        "select",
        "\xe9",
        "x" * 61,
        "x" * 63,
        " - ",
    ]
    headers = [["Note", " note", "Note_2", "$ per unit", "2nd", "Order", None]]
    headers += [rng.choices(tokens, k=14) for _ in range(50)] + [
        random_texts(tokens[1:], 3, 10) + ["x" * 70] * 12
    ]
    actual = (
        create_df(spark, "header array<string>", zip(headers))
        .select(column_names(col("header")))
        .collect()
    )
    assert actual[0][0] == [
        "note",
        "note_2",
        "note_2_2",
        "amount_per_unit",
        "col_2nd",
        "order_col",
        "unnamed_column",
    ]
    assert [row[0] for row in actual] == [
        files.deduplicate_column_names(header) for header in headers
    ]


def test_renders_values_and_keys(session):
    schema = "a decimal(38,18), b decimal(38,18), c decimal(38,18), d decimal(20,0), e date, f string, g double, h bigint"
    df = create_df(
        session,
        schema,
        [
            (
                Decimal(1000),
                Decimal(0),
                Decimal("-1e-9"),
                Decimal(100),
                date(2026, 1, 5),
                " x",
                1e7,
                None,
            )
        ],
    )
    rendered = df.select(
        *(render_value(col(field.name), field.dataType) for field in df.schema)
    ).first()
    assert list(rendered) == [
        "1000",
        "0",
        "-0.000000001",
        "100",
        "2026-01-05",
        " x",
        "10000000",
        "(null)",
    ]
    key_df = df.selectExpr("struct(a, h) AS key")
    assert (
        key_df.select(render_key(col("key"), key_df.schema["key"].dataType)).first()[0]
        == "a=1000 | h=(null)"
    )


def staged(spark, data_type, values):
    df = create_df(spark, f"value {data_type}", zip(values))
    return [
        row[0]
        for row in df.select(
            render_cell(col("value"), df.schema["value"].dataType)
        ).collect()
    ]


def test_floats_are_staged_in_shortest_representation(session):
    rng = random.Random(5)
    values = FLOATS + [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    values += [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-4, 19), rng.randint(0, 17))
        for _ in range(5000)
    ]
    assert staged(session, "double", values) == list(map(cells.staged_text, values))


def test_other_types_are_staged_in_round_trip_format(session):
    timestamps = [
        datetime(2026, 3, 8),
        datetime(2026, 3, 8, 2, 30),
        datetime(2026, 3, 8, 0, 0, 0, 500),
        None,
    ]
    assert staged(session, "timestamp_ntz", timestamps) == [
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-03-08 00:00:00.000500",
        "",
    ]
    assert staged(session, "boolean", [True, False]) == ["TRUE", "FALSE"]
    assert staged(session, "float", [0.1]) == ["0.1"]
    assert staged(session, "decimal(20,9)", [Decimal("1e-9")]) == ["0.000000001"]
