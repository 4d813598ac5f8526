import csv
import random

import pytest

from flowlens.functions import csv_cells, numbers, probabilities, text
from flowlens.functions.sql import literal, quoted
from tests.builders import INF, NAN, make_dataframe


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in make_dataframe(spark, x=values).selectExpr(expression).collect()
    ]


@pytest.mark.parametrize(
    "value",
    ["it's", "back\\slash", "${env:HOME}", "", -(2**63), 0.1 + 0.2, -INF, [1, None]],
)
def test_literals_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_column_names_with_special_characters_can_be_quoted(spark):
    assert (
        make_dataframe(spark, **{"a.b `c`/s": [1]})
        .selectExpr(quoted("a.b `c`/s"))
        .first()[0]
        == 1
    )


def test_null_and_non_finite_values_are_classified(spark):
    values = [None, NAN, INF, -INF, -0.0, 1.7e308]
    assert (
        evaluate(spark, numbers.is_null_or_non_finite("x"), values)
        == [True] * 4 + [False] * 2
    )
    assert evaluate(spark, numbers.invalid_value_kind("x"), values) == [
        "null",
        "nan",
        "inf",
        "-inf",
        None,
        None,
    ]


def test_division_by_zero_returns_default(spark):
    assert evaluate(spark, numbers.safe_divide("10", "x"), [0, 4, None]) == [
        0.0,
        2.5,
        None,
    ]
    assert evaluate(spark, numbers.safe_divide("NULL", "x", "-1D"), [0, 4]) == [
        -1.0,
        None,
    ]


def test_last_bin_includes_upper_bound(spark):
    assert evaluate(
        spark, numbers.bin_index("x", "0D", "10D", 5), [0.0, 1.99, 2.0, 10.0]
    ) == [0, 0, 1, 4]


def test_rounding_to_significant_bits_preserves_order(spark):
    values = sorted(
        [
            -1e308,
            1e308,
            0.0,
            5e-324,
            *(random.Random(seed).gauss(0, 1) for seed in range(500)),
        ]
    )
    rounded = evaluate(spark, numbers.round_to_significant_bits("x", 3), values)
    assert rounded == sorted(rounded)
    assert len(set(rounded)) < 100


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert evaluate(
        spark, text.trim_whitespace("x"), ["\t\xa0Port Scan\u3000 ", " ", None]
    ) == ["Port Scan", "", None]


def test_header_normalization_matches_in_sql_and_python(spark):
    headers = [
        " Bwd Packets/s",
        "ATTACK TYPE\xa0",
        "Unnamed: 0",
        "Init_Win__bytes",
        "Größe",
    ]
    expected = ["bwd_packets_s", "attack_type", "unnamed_0", "init_win_bytes", "größe"]
    assert evaluate(spark, text.column_name("x"), headers) == expected
    assert [text.column_name_of(header) for header in headers] == expected


def test_argmax_returns_first_label_on_ties(spark):
    assert evaluate(
        spark, probabilities.argmax_label("x", ["a", "b", "c"]), [[0.2, 0.4, 0.4]]
    ) == ["b"]


def test_only_finite_confidences_below_threshold_need_review(spark):
    assert (
        evaluate(spark, probabilities.needs_review("x"), [0.59, 0.6, NAN, None, -INF])
        == [True] + [False] * 4
    )


def test_cell_splitting_matches_stdlib_csv_reader(spark):
    rng = random.Random(3)
    lines = ["".join(rng.choices('a,"" é', k=rng.randint(1, 12))) for _ in range(2000)]
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, csv_cells.split_cells("x"), lines) == expected
    assert evaluate(spark, csv_cells.count_cells("x"), lines) == [
        len(cells) for cells in expected
    ]
    expected_unclosed = [len(list(csv.reader([line, "next"]))) == 1 for line in lines]
    assert (
        evaluate(spark, csv_cells.has_unclosed_quote("x"), lines) == expected_unclosed
    )


def test_long_quoted_cell_round_trips(spark):
    cell = 'a,"b' * 50_000
    assert evaluate(
        spark, csv_cells.split_cells(csv_cells.to_csv_cell("x")), [cell]
    ) == [[cell]]
