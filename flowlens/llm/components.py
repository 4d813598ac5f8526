"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, min_by

from flowlens.operators.joins import join_lookup
from flowlens.workspace import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's minimum id as ``root``, ignoring self-loops.

    Each iteration maps every node to the minimum of itself and its neighbours. Iterations alternate between id order,
    which contracts star graphs immediately, and hash order, which shrinks any graph by a constant factor. Neighbours
    are only ever aggregated to their minimum, so high-degree nodes cannot overload a task.
    """
    edges = _normalise_edges(input_edges)
    root_mappings = []
    while not edges.isEmpty():
        root_mappings.append(stored(_find_min_neighbours(edges, len(root_mappings))))
        edges = _normalise_edges(
            replace_with_roots(
                replace_with_roots(edges, "a", root_mappings[-1], "b"),
                "b",
                root_mappings[-1],
                "a",
            )
        )
    if len(root_mappings) <= 1:
        return root_mappings[0] if root_mappings else edges.toDF("node", "root")

    components = root_mappings[0]
    for mapping in root_mappings[1:]:
        components = replace_with_roots(components, "root", mapping, "node")
    components = stored(components)
    min_ids = stored(components.groupBy("root").agg(F.min("node")).toDF("node", "root"))
    return stored(replace_with_roots(components, "root", min_ids, "node"))


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, salt_column: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, if any. ``salt_column`` should vary across a node's rows."""
    lookup = roots.select(col("node").alias(column), col("root").alias("new_name"))
    joined = join_lookup(df, lookup, [column], salt_column, how="left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return stored(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    sort_key = f"xxhash64({{}}, {iteration})" if iteration % 2 else "{}"
    min_endpoint = expr(f"if({sort_key.format('a')} < {sort_key.format('b')}, a, b)")
    candidate_roots = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("root")
    )
    return candidate_roots.groupBy("node").agg(
        min_by("root", expr(sort_key.format("root"))).alias("root")
    )
