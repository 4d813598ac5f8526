"""Convert partition data to NumPy arrays in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.functions.sql import quoted
from flowlens.operators.columns import pack_features

BLOCK_ROWS = 60_000


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.Table]:
    """Rechunk Arrow batches into tables of at most ``block_rows`` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            chunk = batch.slice(start, block_rows)
            if n_rows + chunk.num_rows > block_rows:
                yield pa.Table.from_batches(pending)
                pending, n_rows = [], 0
            pending.append(chunk)
            n_rows += chunk.num_rows
    if pending:
        yield pa.Table.from_batches(pending)


def to_feature_matrix(
    arrays: pa.Array | pa.ChunkedArray, n_features: int
) -> np.ndarray:
    """Convert a ``pack_features`` array column to an (n_features, n_rows) matrix. Nulls become NaN."""
    matrix = np.empty((n_features, len(arrays)))
    start = 0
    for chunk in arrays.chunks if isinstance(arrays, pa.ChunkedArray) else [arrays]:
        matrix[:, start : start + len(chunk)] = (
            chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T
        )
        start += len(chunk)
    return matrix


def summarise_columns(
    rows: DataFrame,
    features: Sequence[str],
    group: str | None,
    summarise: Callable[[str, str, np.ndarray], dict | None],
    schema: str,
) -> DataFrame:
    """Compute one summary row per block, group and feature, without a shuffle.

    ``summarise`` receives the value of the string column ``group`` ('' if ungrouped), the feature name and its
    values. It returns a dict matching ``schema``, or ``None`` to skip the row. The output also includes
    ``group`` and ``feature`` columns.
    """
    output_schema = StructType.fromDDL(f"`group` string, feature string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def unpack_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = to_feature_matrix(batch["inputs"], len(features))
        return pa.record_batch(
            [*matrix, batch["group"]], [*map(str, range(len(features))), "group"]
        )

    def summarise_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        groups = (
            block["group"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        names = groups.dictionary.to_pylist()
        codes = groups.indices.to_numpy()
        group_indices = [
            np.flatnonzero(codes == code) if group else slice(None)
            for code in range(len(names))
        ]
        for feature_idx, feature in enumerate(features):
            values = block.column(feature_idx).to_numpy()
            summaries = [
                {"group": name, "feature": feature, **summary}
                for name, indices in zip(names, group_indices, strict=True)
                if (summary := summarise(name, feature, values[indices]))
            ]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Summarise blocks lazily, holding one copy of each block and releasing it before building the next."""
        return chain.from_iterable(
            map(summarise_block, iter_blocks(map(unpack_features, batches), BLOCK_ROWS))
        )

    packed = pack_features(rows, features, [group] if group else [])
    return packed.selectExpr(
        f"{quoted(group) if group else repr('')} AS group", "inputs"
    ).mapInArrow(summarise_partition, output_schema)
