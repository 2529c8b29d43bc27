"""Connected components and shortest paths on a bipartite graph of members and links.

The input is a table of distinct, non-null (``member``, ``link``) rows, such as users and the
addresses they use. A link's members are never joined pairwise, so the cost stays linear even for a
link with millions of members. Each step is materialized in the shared scratch directory, which
keeps query plans short and lets the work survive executor loss.
"""

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.operators import skew
from logmill.operators.skew import KEY_ROW_COUNT, count_rows_by_key, salted_join
from logmill.sources.parquet import write_parquet
from logmill.sources.scratch import materialize, new_scratch_path

_ITERATIONS_PER_HASH = 3


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Return the component's ``group_id`` and ``group_size`` for each member that shares a link.

    ``group_id`` is the smallest member of the component. Members that share no link are excluded.
    """
    hubs = _find_shared_links(memberships)
    edges = (
        salted_join(memberships, hubs, ["link"], "inner", counts=hubs)
        .select(F.col("hub").alias("a"), F.col("member").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
    roots = find_component_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias(KEY_ROW_COUNT)
    )
    return salted_join(roots, components, ["root"], "inner", counts=components).select(
        F.col("node").alias("member"),
        "group_id",
        F.col(KEY_ROW_COUNT).alias("group_size"),
    )


def find_nearest_source(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from the distinct links in ``sources``.

    Members of a source are 1 hop away, and members sharing a link with them are 2. Returns each
    reachable member with its minimum ``hops`` and the smallest ``source`` at that distance. Each
    link is visited once and then dropped, so every hop processes fewer rows than the previous one.
    """
    memberships = materialize(memberships, "memberships")
    hubs = _find_shared_links(memberships)
    shared_memberships = salted_join(
        memberships, hubs, ["link"], "left_semi", counts=hubs
    )
    unvisited_df = materialize(shared_memberships, "links")
    hot_key_counts = {
        key: _get_hot_key_counts(unvisited_df, key) for key in ("member", "link")
    }

    def join_frontier(
        rows: DataFrame, frontier_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return salted_join(rows, frontier_df, [key], how, counts=hot_key_counts[key])

    def min_source_by(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.min("source").alias("source"))

    scratch_path = new_scratch_path(memberships.sparkSession, "hops")
    reached_df = join_frontier(
        memberships, sources.withColumn("source", F.col("link")), "link"
    )
    for hops in count(1):
        frontier = write_parquet(
            min_source_by(reached_df, "member"), f"{scratch_path}/hops={hops}"
        )
        if frontier.isEmpty():
            break
        links = min_source_by(join_frontier(unvisited_df, frontier, "member"), "link")
        marked_df = materialize(
            join_frontier(unvisited_df, links, "link", "left"), "links"
        )
        unvisited_df = marked_df.filter(F.isnull("source")).drop("source")
        # Earlier frontiers have no unvisited links left, so only the current one needs excluding.
        reached_df = join_frontier(
            marked_df.dropna(subset="source"),
            frontier.drop("source"),
            "member",
            "left_anti",
        )
    return memberships.sparkSession.read.parquet(scratch_path).select(
        "member", F.col("hops").cast("int"), "source"
    )


def _find_shared_links(memberships: DataFrame) -> DataFrame:
    """Return links with multiple members, with their member count and smallest member as ``hub``."""
    return (
        memberships.groupBy("link")
        .agg(F.min("member").alias("hub"), F.count("*").alias(KEY_ROW_COUNT))
        .filter(F.col(KEY_ROW_COUNT) > 1)
    )


def _get_hot_key_counts(rows: DataFrame, key: str) -> DataFrame | None:
    """Compute hot key counts once, for reuse by the joins in every iteration."""
    hot_keys = count_rows_by_key(rows, [key]).filter(
        F.col(KEY_ROW_COUNT) > skew.ROWS_PER_SALT
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys, "hot-keys")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (a, b) to the ``root`` of its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Every node merges into its lowest-ranked neighbour, unless it ranks lowest
    itself. Each new random ranking removes a constant fraction of the nodes, even on a long chain.
    """
    edges = materialize(edges, "edges")
    steps: list[_ContractionStep] = []
    while edge_count := edges.count():
        merges = materialize(
            _find_min_rank_neighbours(edges, step=len(steps)), "merges"
        )
        steps.append(
            _ContractionStep(merges, may_be_hot=edge_count > skew.ROWS_PER_SALT)
        )
        edges = materialize(steps[-1].contract(edges), "edges")
    if not steps:
        return edges.toDF("node", "root")

    roots = steps.pop().merges.select("node", "root")
    for step in reversed(steps):
        roots = step.expand(roots)
    return materialize(roots, "roots")


class _ContractionStep(NamedTuple):
    """One contraction step: ``merges`` has each ``node``, the ``root`` it merges into, and its degree."""

    merges: DataFrame
    may_be_hot: bool

    def contract(self, edges: DataFrame) -> DataFrame:
        """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
        for endpoint in ("a", "b"):
            root_lookup = self.merges.withColumnRenamed("node", endpoint)
            joined_df = salted_join(
                edges, root_lookup, [endpoint], "inner", counts=self._degrees(endpoint)
            )
            edges = joined_df.withColumn(endpoint, F.col("root")).select("a", "b")
        sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        return (
            edges.filter(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()
        )

    def expand(self, roots: DataFrame) -> DataFrame:
        """Propagate the final roots back to the nodes merged in this step."""
        # A root's degree bounds the number of nodes that merge into it.
        root_degrees = self._degrees("root")
        final_roots = roots.toDF("root", "_final")
        joined_df = salted_join(
            self.merges, final_roots, ["root"], "left", counts=root_degrees
        )
        return joined_df.select("node", F.coalesce("_final", "root").alias("root"))

    def _degrees(self, key: str) -> DataFrame | None:
        return (
            self.merges.select(F.col("node").alias(key), KEY_ROW_COUNT)
            if self.may_be_hot
            else None
        )


def _find_min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    ranked_nodes = [
        F.struct(_rank_node(endpoint, step), F.col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*ranked_nodes).alias("_lot"),
        )
        .groupBy("node")
        .agg(F.min("_lot")["node"].alias("root"), F.count("*").alias(KEY_ROW_COUNT))
    )


def _rank_node(node_col: str, step: int) -> Column:
    """Return a node's rank at the given step; ties are broken by node id.

    The first step ranks by id alone, which merges each link's members into their hub. After that,
    each hash is reused for a few steps, so a large cluster keeps its low rank and absorbs its neighbours.
    """
    return (
        F.xxhash64(node_col, F.lit(math.ceil(step / _ITERATIONS_PER_HASH)))
        if step
        else F.lit(0)
    )
