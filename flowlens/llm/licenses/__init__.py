"""License detection using only DataFrame operations.

Combines exact phrase matching with template matching that tolerates rewording and reordering.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, size, xxhash64

from flowlens.functions.sql import literal
from flowlens.llm.licenses.containment import SENTENCE_STRIDE, match_templates, words_of
from flowlens.llm.licenses.templates import PHRASES, TEMPLATES
from flowlens.llm.numerics import to_exact_threshold
from flowlens.llm.texts import sanitise_text

CONTAINMENT_THRESHOLD = 0.9


def find_license_blocks(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return the blocks that contain at least ``threshold`` of a template's distinct words, one row per match.

    The columns are ``doc_id``, the block's ``stride``, ``sentence_no`` and ``start`` word offset, the template's
    ``label`` and ``template_no``, and the ``containment``. Duplicate input rows are counted once.
    """
    return match_templates(
        _with_row_key(docs), templates, to_exact_threshold(threshold)
    ).drop("row_key", "template_ranks")


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, sorted ``labels`` and ``score`` for every input row.

    A mention holds a phrase's 0-based starting ``word`` offset and its ``label``. Phrases are lowercase,
    space-separated words. Labels come from mentions and matched templates, but a template is dropped if its words
    are a strict subset of another template matched in the same sentence. The score is the highest containment, 1 for
    a mention, and 0 if nothing matches, as in a null or empty text. Duplicate rows and rows with a null id are kept.
    """
    texts = _with_row_key(docs)
    matches = match_templates(texts, templates, to_exact_threshold(threshold))
    sentence_matches = matches.groupBy(
        "row_key", "doc_id", col("stride") <= SENTENCE_STRIDE, "sentence_no"
    ).agg(
        expr("collect_set(struct(label, template_ranks AS own)) AS found"),
        F.max("containment").alias("best"),
    )
    is_subsumed = "exists(found, rival -> size(rival.own) > size(it.own) AND size(array_except(it.own, rival.own)) = 0)"
    most_specific = sentence_matches.withColumn(
        "label", expr(f"explode(filter(found, it -> NOT {is_subsumed}).label)")
    )
    doc_matches = most_specific.groupBy(
        col("row_key").alias("found_key"), col("doc_id").alias("found_id")
    ).agg(collect_set("label").alias("matched"), F.max("best").alias("best"))

    tokenised = texts.withColumn("words", words_of(col("text")))
    n_words = size("words").cast("bigint")
    doc_mentions = tokenised.select(
        "doc_id",
        "row_key",
        n_words.alias("n_words"),
        _find_mentions(phrases).alias("mentions"),
    )
    return doc_mentions.join(
        doc_matches, expr("row_key = found_key AND doc_id <=> found_id"), "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "sort_array(array_union(mentions.label, coalesce(matched, array()))) AS labels",
        "if(size(mentions) > 0, 1D, coalesce(best, 0D)) AS score",
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", sanitise_text().alias("text")).withColumn(
        "row_key", xxhash64("text")
    )


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    mention_exprs = ["cast(array() AS array<struct<word: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        words = list(map(literal, phrase.split()))
        has_all_words = " AND ".join(f"array_contains(words, {word})" for word in words)
        is_match = " AND ".join(
            f"get(words, at + {offset}) = {word}" for offset, word in enumerate(words)
        )
        starts = f"filter(if({has_all_words}, sequence(0, size(words) - 1), array_repeat(0, 0)), at -> {is_match})"
        mention_exprs.append(
            f"transform({starts}, at -> struct(bigint(at) AS word, {literal(label)} AS label))"
        )
    return expr(f"sort_array(concat({', '.join(mention_exprs)}))")
