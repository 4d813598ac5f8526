"""Score the traffic files uploaded by analysts.

The job writes the following to the output directory::

    scored/           a directory of CSV parts for each accepted file, with prediction_label and confidence appended
    rejected/         rejected files, with the reason and any missing features
    summary/          per file: its record count, most frequent prediction and mean confidence
    class_shares/     per file: the count and share of each predicted class
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from flowlens.functions.csv_cells import count_cells, to_csv_cell
from flowlens.functions.sql import quoted
from flowlens.models.classifier import Classifier
from flowlens.operators.joins import join_lookup
from flowlens.operators.summaries import class_shares, label_tallies, prediction_summary
from flowlens.session import run_concurrently
from flowlens.sources.csv_files import write_csv_files
from flowlens.sources.reports import write_reports
from flowlens.sources.uploads import validate_uploads, parse_uploads
from flowlens.workspace import checkpoint_dataframe, stored


class ScoredUploads(NamedTuple):
    """Headers of ``accepted`` files, reasons for ``rejected`` files, and scoring ``results`` for accepted lines."""

    accepted: DataFrame
    rejected: DataFrame
    results: DataFrame


def classify_uploads(
    lines: DataFrame, classifier: Classifier, headers: Mapping[str, str] | None
) -> ScoredUploads:
    """Validate each file independently and score the valid files' lines, padding ``content`` to the header width.

    ``headers`` maps each feature to its exact header. Without it, headers are parsed as in capture files.
    """
    required_headers = (
        [headers[name] for name in classifier.features]
        if headers
        else classifier.features
    )
    files, records = parse_uploads(lines, required_headers, exact=bool(headers))
    passthrough_columns = [
        "line_id",
        "file_name",
        "line_no",
        "unparsable",
        "non_numeric",
    ]
    inputs = records.selectExpr(
        *passthrough_columns,
        f"concat(content, repeat(',', n_columns - {count_cells('content')})) AS _padded_line",
        *(
            f"numbers[{position}] AS {quoted(name)}"
            for position, name in enumerate(classifier.features)
        ),
    )
    # Score lines before validating their file to avoid parsing them twice.
    scored = classifier.score(inputs).selectExpr(
        *passthrough_columns,
        "_padded_line AS content",
        "prediction_label",
        "confidence",
    )
    scored = stored(scored)
    file_statuses = checkpoint_dataframe(validate_uploads(files, scored))
    accepted = file_statuses.filter("status = 'ok'").select("file_name")
    rejected = file_statuses.filter("status != 'ok'").selectExpr(
        "file_name", "status", "array_join(missing_features, '; ') AS missing_features"
    )
    results = join_lookup(scored, accepted, ["file_name"], "line_no")
    return ScoredUploads(files.join(accepted, "file_name"), rejected, results)


def score_uploads(
    lines: DataFrame,
    classifier: Classifier,
    out_dir: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the outputs of ``classify_uploads`` and return each accepted line's location and prediction."""
    spark = lines.sparkSession
    accepted, rejected, results = classify_uploads(lines, classifier, headers)
    csv_lines = results.selectExpr(
        "file_name",
        "line_no",
        f"concat_ws(',', content, {to_csv_cell('prediction_label')}, confidence) AS line_text",
    ).union(
        accepted.selectExpr(
            "file_name", "1", "header_text || ',prediction_label,confidence'"
        )
    )
    label_counts = label_tallies(results, ["file_name"])
    reports = {
        "rejected": rejected,
        "summary": prediction_summary(label_counts, ["file_name"]),
        "class_shares": class_shares(label_counts, ["file_name"]),
    }
    run_concurrently(
        spark,
        [
            partial(write_csv_files, csv_lines, out_dir, "scored"),
            partial(write_reports, spark, reports, out_dir),
        ],
    )
    return results.select(
        "line_id", "file_name", "line_no", "prediction_label", "confidence"
    )
