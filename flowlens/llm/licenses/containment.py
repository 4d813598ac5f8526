"""Exact join of text blocks and templates on containment: the fraction of a template's distinct words in a block.

A template's ``stride`` is its length rounded up to a power of two. Blocks are twice as long as their stride and
overlap by half, so any template-length passage fits entirely within one block. A few words could co-occur by chance
in such a block, so blocks for short templates also end at sentence boundaries.

Words are ranked by ascending corpus frequency. A matching block must share a word with the template in both of their
prefixes (prefix filter), contain enough template words overall (length filter) and have enough remaining after the
shared word (positional filter). The exact overlap is computed only for pairs that pass all three filters.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from flowlens.llm.numerics import ceil_fraction_of
from flowlens.sources.tables import create_small_dataframe

SENTENCE_STRIDE = 16

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SENTENCE_END = r"[.!?]\s|\n[ \t\r]*\n"


class _Template(NamedTuple):
    template_no: int
    label: str
    stride: int
    needed: int
    template_ranks: list[int]

    @property
    def prefix(self) -> list[int]:
        return self.template_ranks[: len(self.template_ranks) - self.needed + 1]


def words_of(text: Column) -> Column:
    """Tokenise text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def match_templates(
    texts: DataFrame, templates: Mapping[str, Sequence[str]], threshold: Fraction
) -> DataFrame:
    """Return one row per matching (block, template) pair. All columns other than ``text`` form a text's key."""
    spark = texts.sparkSession
    keys = texts.drop("text").columns
    tokenised = texts.select("*", explode(array(words_of(col("text")))).alias("words"))
    ranks, ranked_templates = _rank_template_words(tokenised, templates, threshold)
    prefix_ranks = {rank for template in ranked_templates for rank in template.prefix}
    prefix_words = [word for word, rank in ranks.items() if rank in prefix_ranks]

    block_keys = [*keys, "stride", "sentence_no", "start"]
    blocks = _build_candidate_blocks(
        tokenised,
        keys,
        sorted({template.stride for template in ranked_templates}),
        prefix_words,
    )
    block_words = blocks.select(
        *block_keys, explode(array_distinct("words")).alias("word")
    )
    ranked_words = block_words.join(
        broadcast(
            create_small_dataframe(spark, ranks.items(), "word string, rank int")
        ),
        "word",
    )
    block_ranks = ranked_words.groupBy(*block_keys).agg(
        sort_array(collect_set("rank")).alias("ranks")
    )

    postings = [
        (*template, pos, rank)
        for template in ranked_templates
        for pos, rank in enumerate(template.prefix)
    ]
    schema = "template_no int, label string, stride int, needed int, template_ranks array<int>, place int, rank int"
    probes = block_ranks.select("*", posexplode("ranks").alias("block_place", "rank"))
    pairs = probes.join(
        broadcast(create_small_dataframe(spark, postings, schema)), ["stride", "rank"]
    )
    length_filter = expr("size(ranks) >= needed")
    positional_filter = expr(
        "least(size(ranks) - block_place, size(template_ranks) - place) >= needed"
    )
    # Deduplicate pairs by keeping only the row for their first shared word.
    is_first_match = ~expr(
        "arrays_overlap(slice(ranks, 1, block_place), slice(template_ranks, 1, place))"
    )
    candidates = pairs.filter(length_filter & positional_filter & is_first_match)
    overlaps = candidates.withColumn(
        "overlap", size(array_intersect("ranks", "template_ranks"))
    )
    return overlaps.filter("overlap >= needed").select(
        *block_keys,
        "label",
        "template_no",
        "template_ranks",
        expr("overlap / size(template_ranks) AS containment"),
    )


def _rank_template_words(
    tokenised: DataFrame, templates: Mapping[str, Sequence[str]], threshold: Fraction
) -> tuple[dict[str, int], list[_Template]]:
    """Return each template word's rank by ascending corpus frequency, and the templates encoded as those ranks."""
    template_rows = [
        (label, text) for label, texts in templates.items() for text in texts
    ]
    templates_df = create_small_dataframe(
        tokenised.sparkSession, template_rows, "label string, text string"
    )
    tokenised_templates = templates_df.select("label", words_of(col("text"))).collect()
    vocabulary = sorted(
        {word for _, words in tokenised_templates for word in words or []}
    )
    occurrences = tokenised.select(explode("words").alias("word")).filter(
        col("word").isin(vocabulary)
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    ranks = {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: counts.get(word, 0))
        )
    }

    ranked_templates = []
    for idx, (label, words) in enumerate(tokenised_templates):
        if words:
            word_ranks = sorted({ranks[word] for word in words})
            stride = 1 << (len(words) - 1).bit_length()
            ranked_templates.append(
                _Template(
                    idx,
                    label,
                    stride,
                    ceil_fraction_of(threshold, len(word_ranks)),
                    word_ranks,
                )
            )
    return ranks, ranked_templates


def _build_candidate_blocks(
    tokenised: DataFrame, keys: list[str], strides: list[int], prefix_words: list[str]
) -> DataFrame:
    """Return the ``words`` of every block that contains a template prefix word, prefiltering texts and sentences."""
    has_prefix_word = exists("words", lambda word: word.isin(prefix_words))
    by_stride = tokenised.filter(has_prefix_word).select(
        *keys, "text", explode(lit(strides or [1])).alias("stride")
    )
    sentences = when(
        col("stride") <= SENTENCE_STRIDE, split("text", _SENTENCE_END)
    ).otherwise(array("text"))
    sentence_words = by_stride.select(
        "*", posexplode(transform(sentences, words_of)).alias("sentence_no", "words")
    )
    starts = "sequence(0, greatest(0, size(words) - stride - 1), stride)"
    blocks_expr = f"inline(transform({starts}, start -> struct(start, slice(words, start + 1, 2 * stride)))) AS (start, words)"
    return (
        sentence_words.filter(has_prefix_word)
        .selectExpr(*keys, "stride", "sentence_no", blocks_expr)
        .filter(has_prefix_word)
    )
