"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.tables import create_small_dataframe

SYLLABLES = {
    "xa": "th er on an re he in ed nd ha".split(),
    "xb": "sch ung keit ver ge pf ie zu ach ö".split(),
    "xc": "ci ón ña rr ll ue ado ez os ja".split(),
}
# Covers texts with no words, non-ASCII scripts, control characters, and very long words, lines and documents.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "12 345 !?",
    "x",
    "İstanbul ǅ ß K 🙂 𝒜 中文字符 é \x00\x1c\x85\xa0 ",
    "a" * 100_000,
    "word " * 50_000,
    "line.\n" * 20_000,
]


def words(rng: random.Random, count: int, language: str = "xa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(rng: random.Random, n_lines: int = 4, language: str = "xa") -> str:
    return "\n".join(
        " ".join(words(rng, rng.randint(8, 25), language)).capitalize() + "."
        for _ in range(n_lines)
    )


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    """Return an edited copy of the words. Each edit replaces a random word with zero, one or two new words."""
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = words(rng, rng.randint(0, 2), "xb")
    return edited


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return create_small_dataframe(spark, enumerate(values), "doc_id bigint, label int")


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def capture_intermediate_tables(monkeypatch, module) -> list[DataFrame]:
    """Patch ``module.stored`` and return a list that records every DataFrame passed to it."""
    captured, original_stored = [], module.stored
    monkeypatch.setattr(
        module, "stored", lambda rows: captured.append(rows) or original_stored(rows)
    )
    return captured


def runs_python(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow", "ExistingRDD"))
