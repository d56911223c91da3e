"""Tests for header validation, field parsing and casting of input files. Malformed lines are synthetic."""

import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import json_line
from tests.support import HEADER, make_df, collect_rows
from tillbook import schemas
from tillbook.functions.delimited import split_blocks, split_fields, strict_cast
from tillbook.operators import deliveries, headers
from tillbook.operators.json_lines import parse_json_text
from tillbook.sources.bucket import read_snapshot_inbox

NUMBERED_TEXT_SCHEMA = schemas.build_schema(n=schemas.INTEGER, text=schemas.STRING)
FIELDS = st.lists(st.text('a,"\\$ \té \U0001f600', max_size=6), min_size=2, max_size=5)


def evaluate(spark, expression, texts):
    df = make_df(
        spark,
        NUMBERED_TEXT_SCHEMA,
        [{"n": n, "text": text} for n, text in enumerate(texts)],
    )
    return [
        value for _, value in collect_rows(df.select("n", expression.alias("value")))
    ]


def run_header_check(spark, files, required_schema=schemas.DELIVERED_SALE_SCHEMA):
    objects = [
        {"path": f"sales_data/{name}", "content": text} for name, text in files.items()
    ]
    inbox = read_snapshot_inbox(make_df(spark, schemas.BUCKET_OBJECT_SCHEMA, objects))
    return headers.check_headers(inbox, required_schema)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(FIELDS, min_size=20), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    assert evaluate(spark, split_fields(F.col("text")), lines) == records


def test_split_fields_preserves_long_quoted_field(spark):
    field = 'a,"' * 200_000
    line = '1,"{}",2'.format(field.replace('"', '""'))
    assert evaluate(spark, split_fields(F.col("text")), [line]) == [["1", field, "2"]]


def test_blocks_split_on_line_boundaries(spark):
    text = "one\r\ntwo\U0001f600\rthree is long\n\nfour"
    (blocks,) = evaluate(spark, split_blocks(F.col("text"), 4), [text])
    assert len(blocks) > 2
    assert "".join(blocks) == text
    assert all(block[0] in "\r\n" for block in blocks[1:])


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            schemas.INTEGER,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\x85"],
        ),
        (
            schemas.MONEY,
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 60: Decimal(0),
            },
            ["1.", ".5", "1e2", "NaN", "9999999999999999.995"],
        ),
        (
            schemas.DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-01-01", "2024-1-1"],
        ),
        (schemas.STRING, {" ": " "}, [""]),
    ],
)
def test_strict_cast_returns_null_for_malformed_values(spark, data_type, good, bad):
    values = evaluate(spark, strict_cast(F.col("text"), data_type), [*good, *bad])
    assert values == [*good.values(), *[None] * len(bad)]


def test_header_validation_results(spark):
    files = {
        "a.csv": f"\ufeff\n \t\nnote,{HEADER}",
        "b.CSV": HEADER,
        "c.csv": "",
        "d.csv": HEADER.replace("store_id", "Store_Id"),
        "e.csv": f"{HEADER},x,X",
    }
    assert collect_rows(
        headers.build_header_report(run_header_check(spark, files))
    ) == [
        ("sales_data/a.csv", "accepted", "", "note"),
        ("sales_data/b.CSV", "not_csv", None, None),
        ("sales_data/c.csv", "missing_columns", HEADER.replace(",", "|"), ""),
        ("sales_data/d.csv", "missing_columns", "store_id", "Store_Id"),
        ("sales_data/e.csv", "repeated_columns", "", "x|X"),
    ]


@pytest.mark.parametrize(
    ("files", "outcome"),
    [
        ({}, "no_files"),
        ({"a.txt": HEADER}, "no_csv_files"),
        ({"a.csv": "x"}, "no_valid_files"),
        ({"a.csv": "x", "b.csv": HEADER}, "ready"),
    ],
)
def test_delivery_outcomes(spark, files, outcome):
    assert (
        deliveries.summarise_delivery(run_header_check(spark, files)).first().outcome
        == outcome
    )


def test_json_lines_parser_reports_errors_and_extra_fields(spark):
    expected = {
        json_line(): (None, None),
        json_line(b="2", a="1", c=3): (None, "1, 2"),
        json_line(a=""): (None, ""),
        json_line(price="5"): ("price", None),
        json_line() + " junk": ("not_an_object", None),
        "{}": ("missing_keys", None),
    }
    parsed_df = parse_json_text(
        make_df(spark, NUMBERED_TEXT_SCHEMA, [{"text": "\n".join(expected)}])
    )
    rows = collect_rows(parsed_df, "raw_line", "reason", "additional_column")
    assert {line: tuple(rest) for line, *rest in rows} == expected


def test_json_amounts_are_parsed_without_float_precision_loss(spark):
    line = json_line(price="@").replace(
        '"@"', "9999999999999999.004999999999999999999999999"
    )
    parsed_df = parse_json_text(make_df(spark, NUMBERED_TEXT_SCHEMA, [{"text": line}]))
    assert collect_rows(parsed_df, "price") == [(Decimal("9999999999999999.00"),)]
