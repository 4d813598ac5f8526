"""Route each document to only the shards that may contain a match, and search those shards.

Every document has a ``rank``, the size and id of its component, and searches only for higher-ranked matches. Each
pair is therefore searched once, and the members of a dominant duplicate cluster issue no queries.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, posexplode, struct, xxhash64

from flowlens.llm.jaccard.shards import Shard, unpack_shingle_sets
from flowlens.llm.jaccard.shingles import SimilaritySettings
from flowlens.operators.joins import join_lookup
from flowlens.workspace import stored

QUERY_SHINGLES_PER_TASK = 50_000

_LINK_COLUMNS = ["a", "b", "n_common", "n_union"]


def explode_prefixes(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return one row per prefix ``key``. If it is the first shared shingle, ``max_size`` bounds the size of a match."""
    size_ratio = (1 + likeness.threshold) / likeness.threshold
    entries = docs.select(
        "doc_id",
        "shard",
        "n_shingles",
        "n_shared",
        posexplode("prefix").alias("place", "key"),
    )
    max_size = f"(n_shared - place) * {size_ratio.numerator} div {size_ratio.denominator} - n_shingles AS max_size"
    return entries.selectExpr("key", "doc_id", "shard", "n_shingles", max_size)


def filter_cross_shard_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries whose key occurs in more than one shard."""
    key_flags = entries.groupBy("key").agg(
        (F.min("shard") != F.max("shard")).alias("crosses")
    )
    return join_lookup(
        entries, stored(key_flags.filter("crosses").select("key")), ["key"], "doc_id"
    )


def leader_routes(entries: DataFrame) -> DataFrame:
    """Route each ranked entry to the single shard that has its key at the highest rank. This always scales linearly."""
    return _filter_below_max_rank(entries).select("doc_id", "leader.shard").distinct()


def all_routes(entries: DataFrame) -> DataFrame:
    """Route each ranked entry to every shard that has its key at a higher rank and passes the size filter."""
    shard_stats = entries.groupBy("key", col("shard").alias("target")).agg(
        F.max("rank").alias("top_rank"),
        F.min("n_shingles").alias("least_size"),
        F.max("max_size").alias("reach"),
    )
    is_candidate = expr(
        "rank < top_rank AND least_size <= max_size AND n_shingles <= reach"
    )
    matched = join_lookup(
        _filter_below_max_rank(entries), stored(shard_stats), ["key"], "doc_id"
    ).filter(is_candidate)
    return matched.select("doc_id", col("target").alias("shard")).distinct()


def search(
    docs: DataFrame, routes: DataFrame, likeness: SimilaritySettings, every_link: bool
) -> DataFrame:
    """Search the shards that ranked documents are routed to, and return links between components ``a`` and ``b``.

    Unless ``every_link`` is set, a task skips documents that it has already connected. A shard with many
    queries is replicated across as many tasks as its load requires.
    """
    routes = stored(routes.join(docs.select("doc_id", "n_shingles"), "doc_id"))
    part_counts = stored(
        routes.groupBy("shard").agg(
            ceil(F.sum("n_shingles") / QUERY_SHINGLES_PER_TASK).alias("n_parts")
        )
    )
    doc_cols = ["rank.size", "rank.component", "n_shared", "shingles"]
    routed_docs = join_lookup(routes, part_counts, ["shard"], "doc_id").join(
        docs.select("doc_id", *doc_cols), "doc_id"
    )
    queries = routed_docs.withColumn("part", pmod(xxhash64("doc_id"), col("n_parts")))
    hosts = join_lookup(docs, part_counts, ["shard"]).selectExpr(
        "shard", *doc_cols, "explode(sequence(0, n_parts - 1)) AS part"
    )
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    queries, hosts = (
        side.toDF(*side.columns).groupBy("shard", "part") for side in (queries, hosts)
    )
    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    return queries.cogroup(hosts).applyInArrow(
        partial(_find_links, likeness=likeness, every_link=every_link), schema
    )


def _filter_below_max_rank(entries: DataFrame) -> DataFrame:
    leaders = stored(
        entries.groupBy("key").agg(F.max(struct("rank", "shard")).alias("leader"))
    )
    return join_lookup(entries, leaders, ["key"], "doc_id").filter("rank < leader.rank")


def _find_links(
    queries: pa.Table, hosts: pa.Table, likeness: SimilaritySettings, every_link: bool
) -> pa.Table:
    shard, links = Shard(hosts, likeness), []
    sizes = hosts["size"].to_numpy()
    components = hosts["component"].to_numpy()
    component_labels = np.append(components, queries["component"].to_numpy())
    host_labels, query_labels = np.split(component_labels, [hosts.num_rows])
    query_docs = zip(
        queries.select(["size", "component", "n_shared"]).to_pylist(),
        unpack_shingle_sets(queries),
        strict=True,
    )
    for query_idx, (row, query) in enumerate(query_docs):
        has_higher_rank = (sizes > row["size"]) | (sizes == row["size"]) & (
            components > row["component"]
        )
        candidate_mask = has_higher_rank & (host_labels != query_labels[query_idx])
        for match_idx, overlap in shard.partners(
            query, row["n_shared"], candidate_mask
        ):
            links.append(
                (
                    row["component"],
                    components[match_idx],
                    overlap,
                    len(query) + shard.sizes[match_idx] - overlap,
                )
            )
            if not every_link:
                component_labels[component_labels == query_labels[query_idx]] = (
                    host_labels[match_idx]
                )
                candidate_mask &= host_labels != query_labels[query_idx]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T), _LINK_COLUMNS
    )
