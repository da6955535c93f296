"""Connected components by randomised graph contraction.

In each iteration, every node is labelled with the lowest-hash node in its neighbourhood, and nodes
with the same label are merged. The graph shrinks by a constant factor, so the number of iterations
is logarithmic in its size, regardless of path lengths (Boegeholz et al., "In-database
connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from tweetloom.network.graph import Graph, with_group_id_and_size, resolve_labels
from tweetloom.sources.scratch import stash


def connected_components(graph: Graph) -> DataFrame:
    """Return each user with their component's id (its minimum user id) and size."""
    levels = []
    while graph.arc_count or not levels:
        labels = stash(_choose_labels(graph, len(levels)), "names")
        levels.append((graph, labels))
        graph = Graph.of(
            graph.renamed(labels).filter(col("uid") != col("cid")).distinct()
        )
    return with_group_id_and_size(resolve_labels(levels), "component")


def _choose_labels(graph: Graph, iteration: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return xxhash64(node, lit(iteration))

    uid = col("uid")
    label = min_by("cid", hash_node(col("cid")))
    # Always taking a neighbour's label contracts all leaves of a hub into one node at once.
    # Keeping a node's own label when its hash is lower lets both endpoints of an edge merge.
    if iteration % 3:
        label = when(hash_node(uid) < hash_node(label), uid).otherwise(label)
    return graph.arcs.groupBy("uid").agg(label.alias("name"))
