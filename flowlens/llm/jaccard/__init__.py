"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Use corpus-wide shingle frequencies to prune documents that cannot have a match (``rarity``).
3. Build a sharded inverted index of the remaining candidates (``shards``).
4. Route each candidate to the shards that may contain a match (``routing``), where a T-occurrence search merges its
   short posting lists, probes its long ones and keeps the documents with the required overlap (``divide_skip``).

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size forms a single
shingle. Null or blank text has no shingles and never matches. Shingles are identified by 64-bit hashes. Rows with
a null id are ignored, and for duplicate ids the row with the most shingles is used.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from flowlens.errors import require_positive
from flowlens.functions.sql import quote_identifiers
from flowlens.llm.components import connected_components, replace_with_roots
from flowlens.llm.jaccard.rarity import (
    collect_common_shingles,
    profile_shingles,
    find_candidate_prefixes,
)
from flowlens.llm.jaccard.routing import (
    all_routes,
    filter_cross_shard_entries,
    leader_routes,
    explode_prefixes,
    search,
)
from flowlens.llm.jaccard.shards import SHARD_DOCS, build_shards
from flowlens.llm.jaccard.shingles import SimilaritySettings
from flowlens.llm.numerics import to_exact_threshold
from flowlens.llm.texts import ARROW_BATCH_CONF, sanitise_text
from flowlens.operators.joins import join_lookup
from flowlens.session import default_settings
from flowlens.workspace import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8


class JaccardIndex(NamedTuple):
    """A sharded index for Jaccard similarity search.

    ``members`` holds each ``doc_id``, its ``n_shingles`` and its ``representative``, the minimum id with the same
    shingle set.
    """

    members: DataFrame
    shards: DataFrame
    likeness: SimilaritySettings

    def components(self) -> DataFrame:
        """Return each ``doc_id``, its ``n_shingles`` and the minimum id in its connected component as ``component_id``.

        The first pass connects the shards of each large cluster through one leader. The second is exhaustive, but only
        compares documents in different components, so the cost of a near-duplicate cluster is roughly linear in its
        size rather than quadratic.
        """
        entries = stored(
            filter_cross_shard_entries(explode_prefixes(self.shards, self.likeness))
        )
        boundary_docs = stored(
            join_lookup(
                self.shards.drop("prefix"),
                stored(entries.select("doc_id").distinct()),
                ["doc_id"],
            )
        )
        components = self.shards.selectExpr("doc_id AS node", "component AS root")
        for build_routes in (leader_routes, all_routes):
            component_sizes = stored(
                boundary_docs.groupBy("component").agg(count("*").alias("size"))
            )
            docs = join_lookup(
                boundary_docs, component_sizes, ["component"], "doc_id"
            ).withColumn("rank", struct("size", "component"))
            ranked_entries = join_lookup(
                entries, stored(docs.select("doc_id", "rank")), ["doc_id"]
            )
            roots = connected_components(
                search(
                    docs, build_routes(ranked_entries), self.likeness, every_link=False
                )
            )
            boundary_docs = replace_with_roots(
                boundary_docs, "component", roots, "doc_id"
            )
            components = replace_with_roots(components, "root", roots, "node")
        members = self.members.selectExpr(
            "doc_id", "n_shingles", "representative AS component_id"
        )
        return replace_with_roots(
            members,
            "component_id",
            stored(components.filter("node != root").distinct()),
            "doc_id",
        )

    def links(self) -> DataFrame:
        """Return every matching pair of representatives ``a`` < ``b``, with shingle counts ``n_common`` and ``n_union``.

        Unlike ``components``, this is quadratic in the size of a near-duplicate cluster.
        """
        singleton_rank = expr("struct(1L AS size, doc_id AS component)")
        routes = all_routes(
            explode_prefixes(self.shards, self.likeness).withColumn(
                "rank", singleton_rank
            )
        )
        return search(
            self.shards.withColumn("rank", singleton_rank),
            routes,
            self.likeness,
            every_link=True,
        ).distinct()


def index_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_docs: int = SHARD_DOCS,
) -> JaccardIndex:
    """Build the similarity index in three scans of the texts. ``shard_docs`` does not affect the results."""
    require_positive(shingle_words, "words in a shingle")
    likeness = SimilaritySettings(shingle_words, to_exact_threshold(threshold))
    texts = docs.select(
        col("doc_id").cast("bigint"), sanitise_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    with default_settings(docs.sparkSession, ARROW_BATCH_CONF):
        return _index(texts, likeness, shard_docs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row with the minimum id from each connected component. Rows with a null id are preserved."""
    components = index_documents(docs, shingle_words, threshold).components()
    rows_per_id = docs.groupBy("doc_id").count().join(components, "doc_id")
    duplicates = stored(rows_per_id.filter("doc_id != component_id OR count > 1"))
    deduplicated = join_lookup(
        docs, duplicates.select("doc_id"), ["doc_id"], how="anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(docs, repeated_ids, ["doc_id"], how="semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.select(*quote_identifiers(docs.columns))


def _index(
    texts: DataFrame, likeness: SimilaritySettings, shard_docs: int
) -> JaccardIndex:
    profiles = stored(profile_shingles(texts, likeness))
    largest_profile = F.max(struct("n_shingles", "digest", "anchor")).alias("own")
    doc_profiles = stored(
        profiles.groupBy("doc_id").agg(largest_profile).select("doc_id", "own.*")
    )
    non_empty_profiles = doc_profiles.filter("n_shingles > 0")
    distinct_sets = stored(
        non_empty_profiles.groupBy("n_shingles", "digest", "anchor").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    members = join_lookup(
        doc_profiles,
        distinct_sets.selectExpr("digest", "doc_id AS first_id"),
        ["digest"],
        "doc_id",
        how="left",
    )

    common_shingles = collect_common_shingles(profiles)
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    prefixes = stored(
        find_candidate_prefixes(
            texts, distinct_sets, total_shingles, common_shingles, likeness
        )
    )
    candidates = stored(
        join_lookup(texts, prefixes.select("doc_id"), ["doc_id"]).distinct()
    )
    shards = build_shards(
        candidates.join(prefixes, "doc_id").join(distinct_sets, "doc_id"),
        common_shingles,
        likeness,
        shard_docs,
    )
    representative = coalesce("first_id", "doc_id").alias("representative")
    return JaccardIndex(
        members.select("doc_id", "n_shingles", representative), stored(shards), likeness
    )
