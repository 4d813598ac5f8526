import numpy as np
import pytest

from flowlens.errors import DataError
from flowlens.operators import columns, labels
from flowlens.operators.cleaning import CleaningSummary, clean_flows
from flowlens.operators.duplicates import remove_duplicates
from flowlens.operators.imputation import impute_with_medians, fit_medians
from flowlens.operators.narrowing import apply_downcasts, plan_downcasts
from flowlens.operators.overview import describe_table
from flowlens.operators.scaling import Scaler
from flowlens.schema import FlowLayout
from tests.builders import INF, NAN, make_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def flows(spark):
    return make_dataframe(
        spark,
        record_id=[1, 2, 3, 4, 5, 6, 7],
        source_ip=list("abcdefg"),
        protocol=["TCP"] * 5 + [None, "TCP"],
        size=[NAN, INF, 2.0, 2.0, 1.0, 3.0, None],
        attack_type=["DoS", "DoS", "DoS", " DoS", "BENIGN", "DoS", None],
    )


def test_layout_is_inferred_from_column_names_and_types(flows):
    layout = FlowLayout.of(flows.withColumnRenamed("attack_type", " Attack_Type "))
    assert layout == FlowLayout("record_id", " Attack_Type ", ("size",), ("protocol",))
    with pytest.raises(DataError, match="attack_type"):
        FlowLayout.of(flows.drop("attack_type"))


def test_column_names_are_trimmed(spark):
    assert columns.clean_column_names(
        make_dataframe(spark, **{" a b ": [1]})
    ).columns == ["a b"]


@pytest.mark.parametrize(
    ("features", "message"),
    [([], "empty"), (["x", "size", "y"], "'x', 'y'"), (["protocol"], "not numeric")],
)
def test_align_features_reports_all_invalid_features(flows, features, message):
    with pytest.raises(DataError, match=message):
        columns.align_features(flows, features, ["record_id"])


def test_cleaning_imputes_then_deduplicates_then_trims_labels(flows):
    cleaned = clean_flows(flows, FlowLayout.of(flows))
    assert collect_sorted_rows(cleaned.rows) == [
        (1, "TCP", "DoS", 2.0),
        (4, "TCP", "DoS", 2.0),
        (5, "TCP", "BENIGN", 1.0),
    ]
    assert cleaned.summary == CleaningSummary(7, 3, 2, 2, 3)
    assert cleaned.class_counts == {"BENIGN": 1, "DoS": 2}


def test_deduplication_can_be_disabled(flows):
    assert clean_flows(
        flows, FlowLayout.of(flows), drop_duplicates=False
    ).summary == CleaningSummary(7, 3, 2, 0, 5)


@pytest.mark.parametrize(
    ("kept", "message"),
    [
        ("false", "no rows in"),
        ("record_id < 3", "without any finite"),
        ("record_id > 5", "left no rows"),
    ],
)
def test_cleaning_raises_without_usable_data(flows, kept, message):
    with pytest.raises(DataError, match=message):
        clean_flows(flows.filter(kept), FlowLayout.of(flows))


def test_describe_table_raises_on_empty_table(flows):
    with pytest.raises(DataError, match="no rows"):
        describe_table(flows.filter("false"))


def test_imputation_allows_fractional_medians_and_leaves_empty_features_null(spark):
    df = make_dataframe(spark, whole=[1, 2, None], empty=[NAN, INF, None])
    medians, _ = fit_medians(df, df.columns)
    assert collect_sorted_rows(impute_with_medians(df, medians)) == [
        (1.0, None),
        (1.5, None),
        (2.0, None),
    ]


def test_deduplication_normalizes_nans_and_zeros_but_respects_column_position_and_infinity_sign(
    spark,
):
    df = make_dataframe(
        spark,
        key=range(7),
        a=[0.0, -0.0, NAN, None, 1.0, INF, -INF],
        b=[1.0] * 4 + [None, 1.0, 1.0],
    )
    deduplicated_df = remove_duplicates(df, "key", ["a", "b"])
    assert collect_sorted_rows(deduplicated_df, "key", "n_copies") == [
        (0, 2),
        (2, 2),
        (4, 1),
        (5, 1),
        (6, 1),
    ]
    assert describe_table(df.drop("key")) == ((7, 2, 2, 0, 3, 2), {"a": 2, "b": 1})


def test_scaler_fits_on_imputed_columns_and_reuses_fitted_statistics(spark):
    scaler = Scaler.fit(
        make_dataframe(spark, x=[1.0, 2.0, 9.0, INF], flat=[0.1] * 4, empty=[NAN] * 4),
        ["x", "flat", "empty"],
    )
    live_df = make_dataframe(spark, empty=[1.0], flat=[1.1], x=[NAN])
    scaled = Scaler.from_document(scaler.to_document()).transform(live_df).first()
    assert scaled.asDict() == pytest.approx(
        {"empty": None, "flat": 1.0, "x": (2 - 3.5) / np.std([1, 2, 9, 2])}
    )


def test_types_are_downcast_only_when_values_fit(spark):
    df = make_dataframe(
        spark,
        a=[-128, 127],
        b=[128, None],
        c=[2**31, 0],
        d=[0.1, INF],
        e=[16_777_217.0, NAN],
        f=[1e300, 0.0],
    )
    downcast_df = apply_downcasts(df, plan_downcasts(df, df.columns))
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "bigint",
        "float",
        "double",
        "double",
    ]
    assert collect_sorted_rows(downcast_df, "a", "b", "c") == collect_sorted_rows(
        df, "a", "b", "c"
    )


def test_label_encoding_uses_code_point_order_and_round_trips(spark):
    df = make_dataframe(spark, label=["DoS", "é", "DDoS", "", "dos", "DoS"])
    classes = list(labels.class_counts(df))
    encoded_df = labels.encode_labels(df, classes)
    assert [row.label_code for row in encoded_df.collect()] == [2, 4, 1, 0, 3, 2]
    assert collect_sorted_rows(
        labels.decode_labels(encoded_df.drop("label"), classes), "label"
    ) == collect_sorted_rows(df)


def test_balanced_weights_give_every_class_the_same_total(spark):
    df = make_dataframe(spark, label=["a"] * 90 + ["b"] * 8 + ["c"] * 2)
    weighted_df = labels.with_weights(
        df, labels.balanced_weights(labels.class_counts(df))
    )
    assert [
        total for _, total in collect_sorted_rows(weighted_df.groupBy("label").sum())
    ] == pytest.approx([100 / 3] * 3)


@pytest.mark.parametrize("counts", [{}, {"BENIGN": 5}])
def test_balanced_weights_require_at_least_two_classes(counts):
    with pytest.raises(DataError):
        labels.balanced_weights(counts)
