"""Tests for the SQL expression builders, checked against Python's arithmetic, formatting and CSV writer."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.errors import MissingColumnsError
from riskweave.functions import csv_fields, draws, formulas, numeric, text
from tests.support import collect_column, collect_rows, collect_single_row

# Each example runs a Spark query, so use a few examples with many values each.
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, values, data_type=None):
    """Evaluate a SQL expression for each value of ``x`` and return the results in input order."""
    df = spark.createDataFrame(
        pa.table({"place": range(len(values)), "x": pa.array(values, data_type)})
    )
    return collect_column(
        formulas.with_columns(df, result=expression), "result", "place"
    )


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "two\nlines",
        "",
        0.1,
        -1e300,
        math.inf,
        -(2**63),
        True,
        None,
    ]
    values.append(date(2024, 2, 29))
    row = collect_single_row(
        formulas.with_constants(
            spark.range(1), **{f"v{i}": value for i, value in enumerate(values)}
        )
    )
    assert list(row.values())[1:] == values


@few_examples
@given(
    texts=st.lists(
        st.text(
            st.sampled_from("'\"\\${}%_-/*;n0u\n\t") | st.characters(codec="utf-8")
        ),
        min_size=20,
    )
)
def test_string_literals_are_escaped_against_sql_injection(spark, texts):
    assert (
        spark.sql(f"SELECT array({formulas.format_literals(texts)})").first()[0]
        == texts
    )


def test_with_columns_replaces_in_place_and_preserves_special_column_names(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `odd name.x`, 3 AS b")
    assert collect_single_row(formulas.with_columns(df, b="a", a="b", c="a + b")) == {
        "a": 3,
        "odd name.x": 2,
        "b": 1,
        "c": 4,
    }


def test_empty_records_return_empty_dataframe_with_schema(spark):
    df = formulas.records_to_dataframe(spark, [], {"name": "string", "size": "bigint"})
    assert df.dtypes == [("name", "string"), ("size", "bigint")] and df.isEmpty()


def test_require_columns_reports_missing_columns():
    with pytest.raises(MissingColumnsError, match="the book: age, region"):
        formulas.require_columns(["income"], ["age", "income", "region"], "the book")


def test_clip_and_finite_or_null_preserve_nulls(spark):
    assert evaluate_expression(
        spark, numeric.clip("x", 0.0, 20.0), [None, -1.0, 5.0, 21.0]
    ) == [None, 0.0, 5.0, 20.0]
    assert evaluate_expression(
        spark, numeric.finite_or_null("x"), [math.nan, math.inf, -math.inf, None, 1.5]
    ) == [None] * 4 + [1.5]


def test_round_half_even_matches_numpy(spark):
    values = np.linspace(0, 1, 100_001)
    assert (
        evaluate_expression(spark, numeric.round_half_even("x", 4), values)
        == values.round(4).tolist()
    )


def test_round_to_hundredths_matches_decimal_rounding(spark):
    values = [
        Decimal(thousandths) / 1000
        for thousandths in (*range(-3000, 3000), *range(39_000_000, 39_003_000))
    ]
    expected = [
        float(value.quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for value in values
    ]
    assert (
        evaluate_expression(
            spark, numeric.round_to_hundredths("x"), [float(value) for value in values]
        )
        == expected
    )


def test_ratios_round_half_to_even(spark):
    assert evaluate_expression(
        spark, numeric.rounded_ratio("x", "20000", 4), [1, 3, 5]
    ) == [0.0, 0.0002, 0.0002]
    assert evaluate_expression(spark, numeric.rounded_ratio("1", "x", 4), [0]) == [None]


def test_formats_values_for_display(spark):
    assert evaluate_expression(
        spark, text.format_percent("x"), [0.8725, 0.8735, 1.0, math.nan]
    ) == ["87.2%", "87.4%", "100.0%", None]
    assert evaluate_expression(
        spark, text.format_percent("x", 0), [0.125, 0.455, -0.02, None]
    ) == ["12%", "46%", "-2%", None]
    assert evaluate_expression(
        spark, text.format_money("x"), [1_250_000, -250_000, None]
    ) == ["$1,250,000", "$-250,000", None]
    assert evaluate_expression(
        spark, text.format_signed("x", 3), [0.1234, -0.5, -1e-6]
    ) == ["+0.123", "-0.500", "+0.000"]
    assert evaluate_expression(spark, text.fill_template("Age: {x}."), [41, None]) == [
        "Age: 41.",
        "Age: unavailable.",
    ]


def test_draws_are_uniform_and_independent(spark):
    draw_exprs = {
        "a": draws.uniform("id", 1, "a"),
        "b": draws.uniform("id", 1, "b"),
        "c": draws.uniform("id", 2, "a"),
    }
    samples = formulas.with_columns(spark.range(50_000), **draw_exprs).toPandas()
    assert np.abs(np.sort(samples["a"]) - np.linspace(0, 1, len(samples))).max() < 0.01
    assert np.abs(samples.corr().to_numpy() - np.eye(4)).max() < 0.02


@few_examples
@given(
    records=st.lists(
        st.lists(st.text(st.sampled_from(' ,"\\añ')), min_size=1), min_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, csv_fields.split_fields("x"), buffer.getvalue().splitlines()
        )
        == records
    )


def test_split_fields_returns_null_for_malformed_quotes(spark):
    assert (
        evaluate_expression(
            spark, csv_fields.split_fields("x"), ['1,"open', '1,a"b', '"a"b,1', '"""']
        )
        == [None] * 4
    )


def test_split_fields_handles_very_long_quoted_fields(spark):
    field = 'a,"' * 50_000
    line = '1,"' + field.replace('"', '""') + '"'
    assert evaluate_expression(spark, csv_fields.split_fields("x"), [line]) == [
        ["1", field]
    ]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+5", " 5", "5.0", "٣", "-", ""],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1e3", "1,000"],
        ),
        (
            "double",
            {"-0.25": -0.25, "3": 3.0, "0": 0.0},
            [".5", "5.", "1e3", "NaN", "0.5d", "9" * 400],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 10:00", "0000-01-01"],
        ),
        ("string", {" null ": " null "}, [""]),
    ],
)
def test_parse_field_accepts_only_supported_formats(spark, kind, accepted, refused):
    values = evaluate_expression(
        spark, csv_fields.parse_field("x", kind), [*accepted, *refused]
    )
    assert values == [*accepted.values(), *[None] * len(refused)]


def test_explode_records_repeats_each_row_per_record(spark):
    exploded_df = formulas.explode_records(
        spark.range(2), [{"name": "a", "size": 0.5}, {"name": "b", "size": 1.5}]
    )
    assert [tuple(row.values()) for row in collect_rows(exploded_df, "id", "name")] == [
        (0, "a", 0.5),
        (0, "b", 1.5),
        (1, "a", 0.5),
        (1, "b", 1.5),
    ]
