"""Detect benchmark contamination in documents, using only DataFrame operations.

1. Slide windows of each item's length over the document, one word at a time. Windows are only built around anchor
   shingles. Every match must contain an anchor, so this filter causes no false negatives.
2. Compute 64-bit SimHash fingerprints from the weighted shingles of each window and item.
3. Use a multi-index on fingerprint blocks to find every pair within a Hamming radius.
4. Verify the candidates using the exact cosine similarity of their weighted shingles.

Words are lowercased runs of letters and digits. A shingle's weight decreases with the number of items containing
it, so benchmark boilerplate contributes little to a match.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)

from flowlens.errors import SettingError, require_positive
from flowlens.functions.sql import to_aliased_columns, quote_identifiers
from flowlens.llm.numerics import to_exact_threshold
from flowlens.llm.texts import sanitise_text
from flowlens.operators.joins import join_lookup
from flowlens.workspace import stored

FINGERPRINT_BITS = 64
BLOCK_BITS = 8
FULL_WEIGHT = 8

_N_BLOCKS = FINGERPRINT_BITS // BLOCK_BITS
_EPSILON = 1e-9
# The variant distinguishes rows with the same id but different text.
_TEXT_KEY = ["doc_id", "variant"]
_WINDOW_KEY = [*_TEXT_KEY, "start", "length"]


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria: a Hamming distance of at most ``radius`` and a cosine similarity of at least ``threshold``.

    At a similarity of exactly 0.8, fingerprints differ by 13 bits on average, and by more than 23 about 0.1% of the
    time. Closer matches are missed far less often, and exact matches are never missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 23

    def __post_init__(self):
        require_positive(self.shingle_words, "words in a shingle")
        to_exact_threshold(self.threshold)
        if not 0 <= self.radius <= FINGERPRINT_BITS:
            raise SettingError(
                f"The radius must be from 0 to {FINGERPRINT_BITS} bits, got {self.radius}."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best window for each matching ``doc_id`` and ``item_id``: its ``similarity``, Hamming ``distance``
    and zero-based ``first_word`` offset. Ties go to the earliest window.

    ``benchmark`` has ``item_id`` and ``text`` columns. A document shorter than an item is treated as a single window.
    Texts and items that are null or shorter than a shingle never match. Duplicate rows count once, and documents
    with a null id are ignored.
    """
    shingled_items = _extract_shingles(benchmark, "item_id", settings).filter(
        "size(shingles) > 0"
    )
    items = stored(
        shingled_items.selectExpr(
            "*", "xxhash64(shingles) AS item", "size(shingles) AS length"
        ).distinct()
    )
    item_shingles = stored(_compute_shingle_weights(items))
    weights = stored(
        item_shingles.filter(col("weight") < FULL_WEIGHT)
        .select("shingle", "weight")
        .distinct()
    )
    max_item_length = items.agg(F.max("length")).first()[0] or 0

    anchors = stored(_select_anchor_shingles(item_shingles, settings))
    candidate_docs = stored(_find_candidate_docs(docs, anchors, settings))
    window_shingles = _explode_window_shingles(
        _build_candidate_windows(candidate_docs, anchors), candidate_docs
    )
    weighted_shingles = join_lookup(
        window_shingles, weights, ["shingle"], "doc_id", how="left"
    ).fillna({"weight": FULL_WEIGHT})
    window_fingerprints = simhash(weighted_shingles, _WINDOW_KEY, max_item_length)
    item_fingerprints = simhash(
        item_shingles, ["item", "length"], max_item_length
    ).withColumnRenamed("energy", "item_energy")
    candidate_pairs = join_within_hamming_radius(
        window_fingerprints, item_fingerprints, settings.radius
    )

    shared_shingles = join_lookup(
        _explode_window_shingles(candidate_pairs, candidate_docs),
        item_shingles.drop("length"),
        ["item", "shingle"],
        "doc_id",
    )
    cosine = expr(
        "sum(weight * weight) / sqrt(first(energy) * first(item_energy)) AS similarity"
    )
    scored = shared_shingles.groupBy(*_WINDOW_KEY, "item", "distance").agg(cosine)
    verified = scored.filter(col("similarity") >= settings.threshold - _EPSILON)
    best_match = F.min(
        expr("struct(-similarity AS loss, start AS first_word, distance)")
    ).alias("best")
    pairs = (
        join_lookup(verified, items.select("item", "item_id"), ["item"], "doc_id")
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return pairs.selectExpr(
        "doc_id",
        "item_id",
        "-best.loss AS similarity",
        "best.distance",
        "best.first_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop all rows whose id has a benchmark match. Other rows, including those with a null id, are kept unchanged."""
    contaminated_ids = stored(
        find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    )
    return join_lookup(docs, contaminated_ids, ["doc_id"], how="anti").select(
        *quote_identifiers(docs.columns)
    )


def simhash(shingles: DataFrame, keys: list[str], max_shingles: int) -> DataFrame:
    """Compute each group's ``fingerprint`` and ``energy`` (sum of squared weights) from ``shingle`` and ``weight``.

    Each fingerprint bit is a weighted majority vote of the shingles. Several per-bit sums are packed into one
    integer, each in a lane wide enough that a group of ``max_shingles`` cannot overflow it.
    """
    lane_bits = next(
        width
        for width in (16, 32, FINGERPRINT_BITS)
        if max_shingles * FULL_WEIGHT < 1 << width - 1
    )
    low_bits_mask = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, lane_bits))
    lane_mask = (1 << lane_bits - 1) - 1
    sum_exprs = {
        f"sum_{n}": f"sum((shiftrightunsigned(shingle, {n}) & {low_bits_mask}L) * weight)"
        for n in range(lane_bits)
    }
    bit_exprs = [
        f"shiftleft(bigint(shiftright(sum_{bit % lane_bits}, {bit - bit % lane_bits}) & {lane_mask}L > total div 2), {bit})"
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = shingles.groupBy(*keys).agg(
        *to_aliased_columns(
            total="sum(weight)", energy="sum(weight * weight)", **sum_exprs
        )
    )
    return totals.selectExpr(*keys, "energy", f"{' | '.join(bit_exprs)} AS fingerprint")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Return all pairs of equal ``length`` whose ``fingerprint``s have a Hamming ``distance`` of at most ``radius``.

    Such a pair differs by at most ``radius div 8`` bits in at least one of its eight blocks. Each item is therefore
    indexed under all values within that distance of each of its blocks, and each window probes with its eight blocks.
    """
    block_values = [
        f"int(shiftright(fingerprint, {n * BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1})"
        for n in range(_N_BLOCKS)
    ]
    blocks_expr = f"posexplode(array({', '.join(block_values)})) AS (block, value)"
    flip_masks = lit(
        [
            mask
            for mask in range(1 << BLOCK_BITS)
            if mask.bit_count() <= radius // _N_BLOCKS
        ]
    )
    expanded_items = items.selectExpr("*", blocks_expr).withColumn(
        "flip", explode(flip_masks)
    )
    index = (
        expanded_items.withColumn("value", expr("value ^ flip"))
        .drop("flip")
        .withColumnRenamed("fingerprint", "indexed")
    )
    candidate_pairs = join_lookup(
        windows.selectExpr("*", blocks_expr),
        stored(index),
        ["length", "block", "value"],
        "doc_id",
    )
    matches = candidate_pairs.withColumn(
        "distance", expr("bit_count(fingerprint ^ indexed)")
    ).filter(col("distance") <= radius)
    return matches.drop("block", "value", "fingerprint", "indexed").distinct()


def _extract_shingles(rows: DataFrame, key: str, settings: MatchSettings) -> DataFrame:
    """Return the key column and a ``shingles`` array of shingle hashes in text order."""
    shingle_words = settings.shingle_words
    words = regexp_extract_all(lower(sanitise_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    hash_expr = f"xxhash64({', '.join(f'words[at + {offset}]' for offset in range(shingle_words))})"
    shingles_expr = f"transform(array_repeat(0, size(words) - {shingle_words - 1}), (unused, at) -> {hash_expr}) AS shingles"
    return rows.select(key, words.alias("words")).selectExpr(key, shingles_expr)


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    item_shingles = items.select(
        "item", "length", explode("shingles").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg(
        ceil(FULL_WEIGHT / (1 + log(count("*")))).alias("weight")
    )
    return join_lookup(item_shingles, stored(weights), ["shingle"], "item")


def _select_anchor_shingles(
    item_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return each item's length and enough of its highest-weight shingles that the rest cannot reach the threshold.

    If a window shares a fraction f of an item's energy (sum of squared weights), their cosine is at most sqrt(f).
    """
    energy_sql_prefix = "sum(weight * weight) OVER (PARTITION BY item"
    cosine_upper_bound = expr(
        f"sqrt({energy_sql_prefix} ORDER BY weight, shingle) / {energy_sql_prefix}))"
    )
    anchors = item_shingles.withColumn("reach", cosine_upper_bound).filter(
        col("reach") >= settings.threshold - _EPSILON
    )
    return anchors.select("shingle", "length").distinct()


def _find_candidate_docs(
    docs: DataFrame, anchors: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the shingles of documents that contain at least one anchor."""
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    shingles = _extract_shingles(texts, "doc_id", settings).select(
        "doc_id", explode_outer("shingles").alias("shingle")
    )
    hits = join_lookup(
        shingles, anchors.select("shingle"), ["shingle"], "doc_id", how="semi"
    )
    shingled_docs = _extract_shingles(
        join_lookup(texts, stored(hits.select("doc_id").distinct()), ["doc_id"]),
        "doc_id",
        settings,
    )
    return shingled_docs.withColumn("variant", xxhash64("shingles")).distinct()


def _build_candidate_windows(
    candidate_docs: DataFrame, anchors: DataFrame
) -> DataFrame:
    """Return every window that contains an anchor and has the same length as that anchor's item."""
    shingles = candidate_docs.selectExpr(
        *_TEXT_KEY, "size(shingles) AS n", "posexplode(shingles) AS (at, shingle)"
    )
    starts_expr = (
        "sequence(greatest(0, at - length + 1), greatest(0, least(at, n - length)))"
    )
    hits = join_lookup(shingles, anchors, ["shingle"], "doc_id")
    return hits.selectExpr(
        *_TEXT_KEY, f"explode({starts_expr}) AS start", "length"
    ).distinct()


def _explode_window_shingles(
    windows: DataFrame, candidate_docs: DataFrame
) -> DataFrame:
    """Return one row per window and distinct ``shingle``, shuffling a document's shingles once for all its windows."""
    window_columns = [name for name in windows.columns if name not in _TEXT_KEY]
    windows_by_text = windows.groupBy(*_TEXT_KEY).agg(
        collect_list(struct(*window_columns)).alias("windows")
    )
    doc_windows = candidate_docs.join(windows_by_text, _TEXT_KEY).select(
        *_TEXT_KEY, "shingles", inline("windows")
    )
    return doc_windows.selectExpr(
        *windows.columns,
        "explode(array_distinct(slice(shingles, start + 1, length))) AS shingle",
    )
