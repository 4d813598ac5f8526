import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.errors import SettingError
from flowlens.llm.components import connected_components
from flowlens.llm.jaccard import drop_near_duplicates, index_documents
from flowlens.llm.jaccard.divide_skip import InvertedIndex, merge_skip
from flowlens.sources.tables import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.brute_force import (
    find_jaccard_pairs,
    find_connected_components,
    shingle_set,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    add_conflicting_columns,
    words,
)

SMALL_SETS = st.sets(st.integers(0, 15), min_size=1).map(sorted)


def make_near_duplicate_corpus(rng):
    """Generate a deduplication test corpus as a mapping from document ID to text.

    Includes a large near-duplicate cluster, a chain of incremental edits, exact duplicates,
    documents sharing a passage, and pairs at and just below the similarity threshold.
    """
    base = words(rng, 80)
    passage = words(rng, 60)
    chain = [words(rng, 60)]
    for _ in range(30):
        chain.append(chain[-1][3:] + words(rng, 3))
    unique_words = [f"w{i}" for i in range(104)]
    texts = (
        [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(120)]
        + chain
        + [words(rng, 30)] * 40
    )
    texts += [passage + words(rng, rng.randint(1, 30)) for _ in range(60)] + [
        words(rng, size) for size in range(1, 9)
    ]
    texts += [
        unique_words,
        unique_words[:84],
        [f"v{word}" for word in unique_words],
        [f"v{word}" for word in unique_words[:83]],
    ]
    texts = [" ".join(tokens) for tokens in texts] + [
        "A b",
        "a\tB\n",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
    ]
    return dict(
        zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts, strict=True)
    )


@given(
    st.lists(SMALL_SETS),
    st.integers(1, 5),
    st.lists(st.booleans(), min_size=16, max_size=16),
)
def test_merge_skip_matches_brute_force_counts(
    posting_lists, min_count, candidate_mask
):
    counts = Counter(set_id for postings in posting_lists for set_id in postings)
    expected = sorted(
        (set_id, count)
        for set_id, count in counts.items()
        if count >= min_count and candidate_mask[set_id]
    )
    assert (
        list(merge_skip(posting_lists, min_count, np.array(candidate_mask))) == expected
    )


@settings(max_examples=300)
@given(st.lists(SMALL_SETS, min_size=1), SMALL_SETS, st.integers(1, 10))
def test_inverted_index_finds_all_sets_meeting_min_overlap(sets, query, min_overlap):
    overlaps = enumerate(len(set(candidate) & set(query)) for candidate in sets)
    actual = InvertedIndex(list(map(np.array, sets))).occurring(
        np.array(query), min_overlap, np.ones(len(sets), bool)
    )
    assert list(actual) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= min_overlap
    ]


@pytest.mark.parametrize(("width", "percent", "shard_docs"), [(5, 80, 7), (2, 55, 60)])
def test_links_and_components_match_brute_force(
    spark, uncoalesced, width, percent, shard_docs
):
    texts = make_near_duplicate_corpus(random.Random(width))
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    links = find_jaccard_pairs(shingles, percent)
    index = index_documents(
        create_documents_df(spark, texts.values(), texts),
        width,
        percent / 100,
        shard_docs,
    )
    components = find_connected_components(shingles, links)
    assert collect_sorted_rows(index.components()) == sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )
    representatives = find_connected_components(
        shingles, [link for link in links if link[2] == link[3]]
    )
    assert (
        dict(collect_sorted_rows(index.members, "doc_id", "representative"))
        == representatives
    )
    assert collect_sorted_rows(index.links()) == [
        link
        for link in links
        if representatives[link[0]] == link[0] and representatives[link[1]] == link[1]
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    ids = [5, 3, 3, 4, 4, None, 8, 9]
    texts = ["a b", "A  b", "A  b", "c", "c d e f g h", "a b", None, None]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, ids), "component_id", "count", "n_shingles"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (8,),
        (9,),
    ]


def test_empty_table_has_no_components(spark):
    assert index_documents(create_documents_df(spark, [])).components().collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(SettingError):
        index_documents(create_documents_df(spark, []), threshold=0)


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    edges = [(node, node + 1) for node in range(60)] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    edges += [tuple(rng.sample(range(-80, 0), 2)) for _ in range(50)] * 2
    components = connected_components(
        create_small_dataframe(
            spark, [*edges, (70, 70), (None, 1)], "a bigint, b bigint"
        )
    )
    assert dict(collect_sorted_rows(components)) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
