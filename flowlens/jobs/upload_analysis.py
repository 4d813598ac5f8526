"""Generate an analysis report for each uploaded file.

Scoring writes the following to the output directory::

    rejected/                   files that cannot be scored, with the rejection reason
    upload_columns.parquet      per accepted file: the headers of its numeric_columns
    upload_records.parquet      per line: its text, its values for those columns and its prediction

The report depends only on these two tables, so different columns can be selected without rescoring. It adds the
CSV directories ``breakdown``, ``confidence_histograms``, ``feature_histograms`` and ``feature_correlations``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from flowlens.functions.numbers import is_finite
from flowlens.functions.sql import literal, to_aliased_columns
from flowlens.jobs.batch_analysis import FEATURE_BINS, N_BINNED_FEATURES
from flowlens.jobs.upload_scoring import classify_uploads
from flowlens.models.classifier import Classifier
from flowlens.operators.correlation import symmetrise_pairs
from flowlens.operators.correlation.pearson import pearson_by_group
from flowlens.operators.distributions import bin_counts, histogram_rows
from flowlens.operators.joins import HotKeys, join_lookup
from flowlens.operators.summaries import (
    benign_breakdown,
    confidence_bins,
    label_tallies,
)
from flowlens.session import run_concurrently
from flowlens.sources.csv_fields import with_fields
from flowlens.sources.csv_tables import infer_columns
from flowlens.sources.reports import write_csv, write_reports
from flowlens.sources.tables import read_table, write_table
from flowlens.workspace import checkpoint_dataframe

_FILE_KEY = ["file_name"]


def analyse_uploads(
    lines: DataFrame,
    classifier: Classifier,
    out_dir: str,
    headers: Mapping[str, str] | None = None,
    selected_columns: Sequence[str] = (),
    n_first: int = N_BINNED_FEATURES,
) -> DataFrame:
    """Score files as in ``score_uploads``, save their inputs and predictions, and run ``write_upload_report``."""
    uploads = classify_uploads(lines, classifier, headers)
    write_csv(uploads.rejected, out_dir, "rejected")
    numeric_columns = (
        infer_columns(lines)
        .filter("inferred_type != 'string'")
        .join(uploads.accepted, "file_name")
    )
    # For duplicate headers, use only the first occurrence.
    columns_by_file = numeric_columns.filter(
        "array_position(header, header[column_no - 1]) = column_no"
    ).groupBy("file_name", "header")
    positions = columns_by_file.agg(
        *to_aliased_columns(places="sort_array(collect_list(column_no))")
    )
    named_columns = positions.withColumn(
        "numeric_columns", expr("transform(places, place -> header[place - 1])")
    )
    columns = write_table(named_columns.drop("header"), out_dir, "upload_columns")

    layouts = columns.selectExpr(
        "file_name",
        f"places || array_repeat(0, {_get_max_numeric_column_count(columns)} - size(places)) AS places",
    )
    records = with_fields(join_lookup(uploads.results, layouts, _FILE_KEY, "line_no"))
    output_records = records.select(
        "file_name", "line_no", "content", "numbers", "prediction_label", "confidence"
    )
    write_table(output_records, out_dir, "upload_records")
    return write_upload_report(lines.sparkSession, out_dir, selected_columns, n_first)


def write_upload_report(
    spark: SparkSession,
    out_dir: str,
    selected_columns: Sequence[str] = (),
    n_first: int = N_BINNED_FEATURES,
) -> DataFrame:
    """Write the report for the scored uploads in ``out_dir`` and return one row of statistics per file.

    Histograms cover each file's first ``n_first`` numeric columns, plus any whose exact header is in
    ``selected_columns``. ``correlations`` is the Pearson matrix of all its numeric columns, in row-major order.
    """
    records = read_table(spark, out_dir, "upload_records")
    is_binned = f"place < {n_first} OR array_contains(cast({literal(list(selected_columns))} AS array<string>), name)"
    columns = read_table(spark, out_dir, "upload_columns").selectExpr(
        "file_name",
        "numeric_columns",
        f"filter(numeric_columns, (name, place) -> {is_binned}) AS binned",
    )
    breakdown, confidence, histograms, correlations = run_concurrently(
        spark,
        [
            lambda: checkpoint_dataframe(
                benign_breakdown(label_tallies(records, _FILE_KEY), _FILE_KEY)
            ),
            lambda: checkpoint_dataframe(
                confidence_bins(records, _FILE_KEY, "line_no")
            ),
            lambda: checkpoint_dataframe(_compute_histograms(records, columns)),
            lambda: checkpoint_dataframe(_compute_correlations(records, columns)),
        ],
    )
    reports = {
        "breakdown": breakdown,
        "confidence_histograms": histogram_rows(confidence).drop("low", "high"),
        "feature_histograms": histogram_rows(histograms).drop("low", "high"),
        "feature_correlations": correlations.drop("a", "b"),
    }
    write_reports(spark, reports, out_dir)

    counts = histograms.groupBy(*_FILE_KEY).agg(
        *to_aliased_columns(
            filled="map_from_entries(collect_list((column_name, counts)))"
        )
    )
    matrices = correlations.groupBy(*_FILE_KEY).agg(
        *to_aliased_columns(cells="sort_array(collect_list((a, b, correlation)))")
    )
    bins_expr = f"transform(binned, name -> coalesce(filled[name], array_repeat(0L, {FEATURE_BINS})))"
    file_stats = (
        breakdown.join(confidence, _FILE_KEY)
        .join(columns, _FILE_KEY)
        .join(matrices, _FILE_KEY)
        .join(counts, _FILE_KEY, "left")
    )
    return file_stats.selectExpr(
        *breakdown.drop("n_records").columns,
        "counts AS confidence_bins",
        "numeric_columns",
        f"map_from_arrays(binned, {bins_expr}) AS feature_bins",
        "cells.correlation AS correlations",
    )


def _get_max_numeric_column_count(columns: DataFrame) -> int:
    return columns.agg(F.max(size("numeric_columns"))).first()[0] or 1


def _compute_histograms(records: DataFrame, columns: DataFrame) -> DataFrame:
    binned_columns_expr = "transform(binned, name -> (name AS column_name, int(array_position(numeric_columns, name)) AS place))"
    joined = join_lookup(
        records,
        columns.selectExpr("file_name", f"{binned_columns_expr} AS wanted"),
        _FILE_KEY,
        "line_no",
    )
    cells = joined.selectExpr("*", "inline(wanted)").selectExpr(
        "file_name", "line_no", "column_name", "numbers[place - 1] AS value"
    )
    return bin_counts(
        cells.filter(is_finite("value")),
        ["file_name", "column_name"],
        FEATURE_BINS,
        "line_no",
    )


def _compute_correlations(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute correlations by column position, since schemas differ between files, then attach the column names."""
    exprs_by_position = {
        str(position): f"numbers[{position}]"
        for position in range(_get_max_numeric_column_count(columns))
    }
    wide = records.select(
        "file_name", "line_no", *to_aliased_columns(**exprs_by_position)
    )
    pairs = symmetrise_pairs(
        pearson_by_group(
            wide, list(exprs_by_position), HotKeys.of(wide, _FILE_KEY, "line_no")
        )
    )
    indexed_pairs = pairs.selectExpr(
        "*", "int(feature_a) AS a", "int(feature_b) AS b"
    ).join(columns, _FILE_KEY)
    name_columns = to_aliased_columns(
        column_a="numeric_columns[a]", column_b="numeric_columns[b]"
    )
    valid_pairs = indexed_pairs.filter("greatest(a, b) < size(numeric_columns)")
    return valid_pairs.select(
        "file_name", "a", "b", *name_columns, "n_pairs", "correlation"
    )
