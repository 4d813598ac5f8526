"""Read and write CSV files as DataFrames of lines: ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

Line 1 of a file is its header. Working on raw lines lets one job process any number of files with
different schemas, while large files are still read and written in parallel.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from flowlens.errors import DataError
from flowlens.functions.sql import literal, to_aliased_columns, over
from flowlens.functions.text import decode_uri_path
from flowlens.operators.joins import join_lookup
from flowlens.sources.storage import StoragePath, escape_glob
from flowlens.sources.tables import create_small_dataframe
from flowlens.workspace import stored

PART_LINES = 100_000
SHELF_FILES = 1_000
UNREADABLE_FILE_GLOB = "{[_.]*,*:*}"

# Lines never contain a line feed, so using it for every special character stops the CSV writer from escaping.
_RAW_CSV_OPTIONS = dict.fromkeys(
    ["sep", "quote", "escape", "comment", "lineSep"], "\n"
) | {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(
    spark: SparkSession, path: str, suffix: str = "", keep_unreadable: bool = False
) -> DataFrame:
    """Read the lines of one file, or of the files in a folder whose names end in ``suffix``.

    No file is silently skipped. An empty file yields one empty line. Files with names that Spark cannot read
    raise ``DataError`` or, with ``keep_unreadable``, yield one null line each.
    """
    location = StoragePath(spark, path)
    if not location.exists():
        raise DataError(f"The input path does not exist: {path}")
    file_names = (
        list_files(location, suffix) if location.is_folder() else [location.name]
    )
    if not file_names:
        raise DataError(f"There are no {suffix or 'CSV'} files in {path}.")
    if not keep_unreadable:
        require_readable(file_names)
    if not any(map(is_readable, file_names)):
        return number_lines(
            create_small_dataframe(
                spark, [], "file_name string, split_start bigint, line_text string"
            ),
            file_names,
        )
    return number_lines(
        scan_lines(spark.read, path, suffix if location.is_folder() else ""), file_names
    )


def list_files(folder: StoragePath, suffix: str, pattern: str = "*") -> list[str]:
    """List files ending in ``suffix``, recursing into partition folders such as ``day=1`` as Spark's readers do."""
    files = []
    for name, is_folder in folder.listing(f"{{{pattern},*=*}}").items():
        if is_folder and "=" in name:
            files += [
                f"{name}/{relative_path}"
                for relative_path in list_files(folder / name, suffix, pattern)
            ]
        elif not is_folder and name.endswith(suffix):
            files.append(name)
    return files


def is_readable(name: str) -> bool:
    """Return whether Spark can read this file name: it skips names starting with ``_`` or ``.`` and fails on ``:``."""
    return (
        ":" not in name
        and not name.rpartition("/")[2].startswith("_")
        and "/." not in f"/{name}"
    )


def require_readable(file_names: Iterable[str]) -> None:
    if unreadable := [name for name in file_names if not is_readable(name)]:
        raise DataError(
            f"Rename {unreadable}: Spark reads no file whose name starts with '_' or '.' or has a ':'."
        )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, suffix: str
) -> DataFrame:
    """Read the lines of all readable files with their file name and split offset, in batch or streaming mode."""
    text_df = reader.options(lineSep="\n", pathGlobFilter=f"[!_.]*{suffix}").text(
        escape_glob(path)
    )
    # Each partition level, such as day=1, adds a column, so the column count is the depth of the relative path.
    file_name_expr = decode_uri_path(
        f"substring_index(_metadata.file_path, '/', -{len(text_df.columns)})"
    )
    return text_df.filter(f"NOT contains({file_name_expr}, ':')").selectExpr(
        f"{file_name_expr} AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(raw_lines: DataFrame, file_names: Sequence[str] = ()) -> DataFrame:
    """Add line numbers to the result of ``scan_lines``. ``line_id`` is sequential across files in name order.

    Each task numbers the lines of its own split, and running totals over the splits give their offsets. Totals are
    computed per bucket (``shelf``) of ``SHELF_FILES`` entries in ``file_names``. A streaming micro-batch is one bucket.
    """
    # Positions depend on how splits were packed into tasks, so materialise them before using them twice.
    raw_lines = stored(raw_lines.withColumn("position", monotonically_increasing_id()))
    file_rows = [
        (name, 0, index // SHELF_FILES, is_readable(name))
        for index, name in enumerate(sorted(file_names))
    ]
    files_df = create_small_dataframe(
        raw_lines.sparkSession,
        file_rows,
        "file_name string, split_start long, shelf int, opens boolean",
    )
    splits = raw_lines.unionByName(files_df, allowMissingColumns=True).groupBy(
        "file_name", "split_start"
    )
    split_counts = splits.agg(
        *to_aliased_columns(
            first="min(position)",
            n="greatest(count(position), 1)",
            shelf="max(shelf)",
            opens="max(opens)",
        )
    )
    file_offsets = split_counts.withColumns(
        {
            "first_no": expr(f"sum(n) {over(['file_name'], 'split_start')} - n + 1"),
            "shelf": expr(
                f"coalesce(max(shelf) {over(['file_name'], 'split_start')}, 0)"
            ),
        }
    )
    running_totals = stored(
        file_offsets.withColumn(
            "up_to", expr(f"sum(n) {over(['shelf'], 'file_name, split_start')}")
        )
    )
    bucket_sizes = (
        [size for _, size in sorted(running_totals.groupBy("shelf").sum("n").collect())]
        if file_names[SHELF_FILES:]
        else []
    )
    global_offsets = running_totals.withColumn(
        "first_id",
        expr(f"{literal([0, *accumulate(bucket_sizes)])}[shelf] + up_to - n + 1"),
    )
    lines = join_lookup(
        raw_lines, global_offsets, ["file_name", "split_start"], "position"
    ).selectExpr(
        "position - first + first_id AS line_id",
        "file_name",
        "position - first + first_no AS line_no",
        "line_text",
    )
    files_without_lines = global_offsets.filter("first IS NULL")
    return lines.union(
        files_without_lines.selectExpr(
            "first_id", "file_name", "first_no", "if(opens, '', NULL)"
        )
    )


def write_csv_files(
    lines: DataFrame, folder: str, name: str, part_lines: int = PART_LINES
) -> str:
    """Write each file as ``<folder>/<name>/file=<file name>/part-*.csv``, overwriting all previous output.

    Part file names sort in line order. Each part has the header and at most ``part_lines`` more lines, so large
    files are written in parallel. Line text is unchanged, but a line with an embedded carriage return is
    surrounded by empty lines. File names are URL-encoded because some file systems reject accented characters.
    """
    part_expr = f"greatest(line_no - 2, 0) DIV {part_lines} AS part"
    parts_df = lines.selectExpr(
        "url_encode(file_name) AS file", part_expr, "line_no", "line_text"
    )
    headerless_parts = parts_df.filter(f"line_no > {part_lines + 1}").select(
        "file", "part"
    )
    if last_part := headerless_parts.agg(F.max("part")).first()[0] or 0:
        parts_df = parts_df.unionByName(
            headerless_parts.distinct().join(
                parts_df.filter("line_no = 1").drop("part"), "file"
            )
        )
    # Assign a file's parts to consecutive partitions, since the partition ID determines the part file name.
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = parts_df.repartitionById(
        n_partitions + last_part,
        expr(f"int(pmod(xxhash64(file), {n_partitions}) + part)"),
    )
    writer = (
        repartitioned_df.sortWithinPartitions("file", "line_no")
        .select("file", "line_text")
        .write.partitionBy("file")
    )
    path = f"{folder}/{name}"
    writer.mode("overwrite").options(
        **_RAW_CSV_OPTIONS, partitionOverwriteMode="static", maxRecordsPerFile=0
    ).csv(path)
    return path
