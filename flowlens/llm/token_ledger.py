"""Token counts by source, language and tokenizer version, updated incrementally with signed deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from flowlens.llm.bpe import Vocabulary, with_token_counts
from flowlens.operators.joins import join_lookup
from flowlens.sources.storage import escape_glob
from flowlens.sources.tables import create_small_dataframe
from flowlens.sources.versions import Version, VersionedFolder
from flowlens.workspace import scratch_scope, stored

GROUP_KEYS = ("source", "lang", "tokenizer")

_COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)
_DELTAS_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ledger input rows with ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``."""
    counts_df = with_token_counts(
        docs.select("doc_id", "source", "lang", "text"), vocabulary
    )
    return counts_df.select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer"),
        "n_tokens",
    )


class TokenLedger:
    """Versioned store of signed per-document deltas and their aggregated totals.

    An insert writes a positive delta, a delete negates the document's current counts, and an update does both.
    Each batch adds its deltas to the previous totals, so other documents are not recounted. Deltas, totals and
    the batch ID are committed atomically: a failed batch has no visible effect, and a replayed batch is a no-op.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, ledger_dir)

    def commit(
        self,
        batch_id: str | int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if its ID has ever been committed.

        The ``doc_id``s in ``deleted`` are removed first, across all tokenizers; unknown IDs are ignored. Then
        ``counts`` is upserted by ``doc_id`` and ``tokenizer``, which may change a document's source or language.
        Duplicate keys keep the largest count. A null count is treated as 0, a null source or language forms its
        own group, and rows with a null ID are dropped.
        """
        if any(
            version.note["batch_id"] == str(batch_id)
            for version in self._versions.newest_first()
        ):
            return False
        counts = (
            create_small_dataframe(self._spark, [], _COUNTS_SCHEMA)
            if counts is None
            else counts
        )
        deleted = counts.limit(0) if deleted is None else deleted
        with scratch_scope():
            inserts_df = stored(_build_insert_deltas(counts))
            retractions_df = self._withdrawals(
                inserts_df, deleted.select(col("doc_id").cast("bigint"))
            )
            self._append(
                {"batch_id": str(batch_id), "whole": False},
                inserts_df.unionByName(retractions_df),
                self.totals(),
            )
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty (source, language, tokenizer version) group."""
        latest_version = self._versions.newest()
        return self._read(
            [latest_version] if latest_version else [], "totals", _TOTALS_SCHEMA
        )

    def compact(self) -> None:
        """Merge all deltas into a snapshot, so later batches look up documents in one table instead of many."""
        snapshot_df = _sum_deltas(self._deltas(), ["doc_id", *GROUP_KEYS])
        self._append(
            {"batch_id": None, "whole": True}, snapshot_df, self.totals().limit(0)
        )

    def _withdrawals(self, inserts_df: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return negative deltas that retract the current counts of updated or deleted documents."""
        changes_df = inserts_df.unionByName(
            deleted.withColumn("gone", lit(True)), allowMissingColumns=True
        )
        affected_df = stored(
            changes_df.groupBy("doc_id").agg(
                collect_set("tokenizer").alias("revised"), F.max("gone").alias("gone")
            )
        )
        # Deltas are sorted by ID, so predicate pushdown skips most of them for a batch of new or nearby IDs.
        min_id, max_id = affected_df.agg(F.min("doc_id"), F.max("doc_id")).first()
        history_df = join_lookup(
            self._deltas().filter(col("doc_id").between(min_id, max_id)),
            affected_df,
            ["doc_id"],
        )
        balances_df = _sum_deltas(
            history_df.filter("gone OR array_contains(revised, tokenizer)"),
            ["doc_id", *GROUP_KEYS],
        )
        return balances_df.withColumns(
            {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
        )

    def _append(
        self, metadata: dict, deltas_df: DataFrame, previous_totals_df: DataFrame
    ) -> None:
        with self._versions.new_version(metadata) as version_dir:
            deltas_df.sortWithinPartitions("doc_id").write.parquet(
                str(version_dir / "deltas")
            )
            written_df = self._read(
                [Version(version_dir, metadata)], "deltas", _TOTALS_SCHEMA
            )
            _sum_deltas(
                previous_totals_df.unionByName(written_df), GROUP_KEYS
            ).write.parquet(str(version_dir / "totals"))

    def _deltas(self) -> DataFrame:
        active_versions = []
        for version in self._versions.newest_first():
            active_versions.append(version)
            if version.note["whole"]:
                break
        return self._read(active_versions, "deltas", _DELTAS_SCHEMA)

    def _read(self, versions: Sequence[Version], table: str, schema: str) -> DataFrame:
        paths = [escape_glob(f"{version.path}/{table}") for version in versions]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], schema)
        )


def _build_insert_deltas(counts: DataFrame) -> DataFrame:
    typed_df = counts.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(string(tokenizer), '') AS tokenizer",
        "struct(coalesce(bigint(n_tokens), 0) AS n_tokens, string(source) AS source, string(lang) AS lang) AS entry",
    )
    deduplicated_df = (
        typed_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "tokenizer")
        .agg(F.max("entry").alias("entry"))
    )
    return deduplicated_df.selectExpr("doc_id", "tokenizer", "entry.*", "1L AS n_docs")


def _sum_deltas(deltas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums_df = deltas_df.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums_df.filter("n_docs != 0")
