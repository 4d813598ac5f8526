import math
from collections import Counter

import pytest
import regex

from flowlens.errors import SettingError
from flowlens.llm import decontamination
from flowlens.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_leaks,
    simhash,
    join_within_hamming_radius,
)
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    capture_intermediate_tables,
    runs_python,
    add_conflicting_columns,
    words,
)


def items(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def compute_max_cosine_similarities(texts, item_texts, shingle_size):
    """Yield the maximum cosine similarity over all sliding windows for each (document, benchmark item) pair."""

    def get_shingles(text):
        tokens = regex.findall(r"[\pL\pM\pN]+", text.lower())
        return [
            tuple(tokens[i : i + shingle_size])
            for i in range(len(tokens) - shingle_size + 1)
        ]

    def squared_norm(shingles):
        return sum(
            math.ceil(8 / (1 + math.log(item_frequencies[shingle] or 1))) ** 2
            for shingle in shingles
        )

    item_frequencies = Counter(
        shingle for item in item_texts for shingle in set(get_shingles(item))
    )
    for doc_id, doc in enumerate(map(get_shingles, texts)):
        for item_id, item in enumerate(map(get_shingles, item_texts)):
            windows = (
                set(doc[i : i + len(item)])
                for i in range(max(1, len(doc) - len(item) + 1))
            )
            overlaps = [
                (squared_norm(window & set(item)), window)
                for window in windows
                if not window.isdisjoint(item)
            ]
            yield doc_id, item_id, max(
                (
                    dot / math.sqrt(squared_norm(window) * squared_norm(set(item)))
                    for dot, window in overlaps
                ),
                default=0,
            )


@pytest.mark.parametrize(
    "matching",
    [MatchSettings(), MatchSettings(shingle_words=2, threshold=0.5, radius=64)],
)
def test_find_leaks_matches_brute_force(spark, rng, matching):
    prompt = words(rng, 12, "xc")
    benchmark = [prompt * (i % 2) + words(rng, rng.randint(10, 60)) for i in range(10)]
    passages = [
        apply_random_edits(rng, rng.choice(benchmark), rng.randint(0, 3))
        for _ in range(50)
    ] + [prompt, benchmark[0][3:]]
    texts = [
        " ".join(
            words(rng, rng.choice([0, 30])) + passage + words(rng, rng.choice([0, 30]))
        )
        for passage in passages
    ]
    benchmark = [", ".join(tokens).upper() for tokens in benchmark]
    cosines = compute_max_cosine_similarities(texts, benchmark, matching.shingle_words)
    min_similarity = matching.threshold - 1e-9
    expected = [
        (doc_id, item_id, pytest.approx(cosine))
        for doc_id, item_id, cosine in cosines
        if cosine >= min_similarity
    ]
    leaks = find_leaks(
        create_documents_df(spark, texts), items(spark, benchmark), matching
    )
    assert (
        10 < len(expected)
        and collect_sorted_rows(leaks, "doc_id", "item_id", "similarity") == expected
    )


@pytest.mark.parametrize("max_shingles", [30, 5_000])
def test_simhash_bits_match_weighted_majority(spark, rng, max_shingles):
    rows = [
        (group_id, rng.getrandbits(64) - 2**63, rng.randint(1, 8))
        for group_id in range(1, 20)
        for _ in range(group_id)
    ]
    fingerprints = simhash(
        create_small_dataframe(spark, rows, "no int, shingle bigint, weight bigint"),
        ["no"],
        max_shingles,
    )
    for group_id, fingerprint in collect_sorted_rows(fingerprints, "no", "fingerprint"):
        votes = [
            sum(
                w if shingle >> bit & 1 else -w
                for key, shingle, w in rows
                if key == group_id
            )
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            vote > 0 for vote in votes
        ]


@pytest.mark.parametrize("radius", [0, 7, 23])
def test_hamming_join_finds_all_pairs_within_radius(spark, rng, radius):
    centres = [rng.getrandbits(64) for _ in range(5)]
    interleaved_bits = [bit * 8 % 64 + bit // 8 for bit in range(64)]
    bit_orders = [interleaved_bits, rng.sample(range(64), 64), range(64)]
    flip_masks = [
        sum(1 << bit for bit in order[:n]) for n in range(30) for order in bit_orders
    ]
    neighbours = [centre ^ mask for centre in centres for mask in flip_masks]

    def create_fingerprints_df(fingerprints, id_column):
        rows = [
            (i, 9, fingerprint - 2**63) for i, fingerprint in enumerate(fingerprints)
        ]
        return create_small_dataframe(
            spark, rows, f"{id_column} int, length int, fingerprint bigint"
        )

    distances = [
        (a, b, (neighbour ^ centre).bit_count())
        for a, neighbour in enumerate(neighbours)
        for b, centre in enumerate(centres)
    ]
    joined = join_within_hamming_radius(
        create_fingerprints_df(neighbours, "doc_id"),
        create_fingerprints_df(centres, "item"),
        radius,
    )
    assert collect_sorted_rows(joined, "doc_id", "item", "distance") == [
        pair for pair in distances if pair[2] <= radius
    ]


def test_handles_edge_case_rows_without_python_udfs(spark, rng, monkeypatch):
    item = " ".join(words(rng, 20))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[7]}{item} {item}",
        item,
        item,
        "another text",
        item,
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [*range(10), 10, 10, 10, None]),
        "shingles",
        "item_id",
        "words",
    )
    benchmark = add_conflicting_columns(
        items(spark, [item, item, item, None, "", "word word"], [1, 1, None, 2, 3, 4]),
        "doc_id",
    )
    intermediate_dfs = capture_intermediate_tables(monkeypatch, decontamination)
    leaks = find_leaks(docs, benchmark)
    assert collect_sorted_rows(leaks) == [
        (doc_id, item_id, 1, 0, offset)
        for doc_id, offset in [(9, 50_000), (10, 0)]
        for item_id in (None, 1)
    ]
    assert not any(map(runs_python, [leaks, *intermediate_dfs]))
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(docs.filter("doc_id IS NULL OR doc_id < 9"))


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    texts = ["one two three four five six"]
    assert find_leaks(create_documents_df(spark, texts), items(spark, [])).isEmpty()
    assert find_leaks(create_documents_df(spark, []), items(spark, texts)).isEmpty()


@pytest.mark.parametrize(
    "setting", [{"radius": 65}, {"threshold": 0}, {"shingle_words": 0}]
)
def test_rejects_out_of_range_settings(setting):
    with pytest.raises(SettingError):
        MatchSettings(**setting)
