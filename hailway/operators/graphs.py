"""Iterative graph algorithms on weighted edges (``source``, ``target``, ``weight``), using joins and aggregations.

Each pass is materialized to shared storage, which truncates lineage and limits recomputation after executor loss
to one pass. Only a few aggregates per pass are collected to the driver, to check for convergence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.session import materialize, get_shuffle_partitions

_LINKS_PER_TASK = 250_000
_WALK_STEPS_PER_PASS = 12
_HOPS_PER_PASS = 4


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalised to sum to 1.

    The random walk teleports to any node with probability 1 - ``damping``, and always from a dangling node.
    Iteration stops when the L1 change in scores over one step is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_probs = edges.join(out_weights, "source").select(
        "source", "target", F.col("weight") / F.col("outgoing") * damping
    )
    # Zero-probability self-loops carry each node's state between steps, even if it has no incoming edges.
    transitions = materialize(
        edge_probs.union(nodes.select("node", "node", F.lit(0.0))).toDF(
            "node", "target", "chance"
        )
    )
    num_partitions = _estimate_task_count(transitions)

    score = F.col("score")
    is_self_loop = F.col("node") == F.col("target")
    state = transitions.groupBy("node").agg((1 - F.sum("chance")).alias("jumps"))
    state = state.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
    while True:
        total_score, teleport_per_node, l1_change = state.agg(
            F.sum(score),
            F.avg(score * F.col("jumps")),
            F.sum(F.abs(score - F.col("previous"))),
        ).first()
        if total_score is None or l1_change < tolerance * total_score:
            return state.select("node", (score / (total_score or 1)).alias("score"))
        # Rescale so that teleportation adds exactly 1 per node at each step. Normalised scores are unaffected.
        state = state.withColumn("score", score / teleport_per_node).repartition(
            num_partitions, "node"
        )
        for _ in range(_WALK_STEPS_PER_PASS):
            contributions = state.join(transitions, "node", "left").groupBy(
                F.col("target").alias("node")
            )
            state = contributions.agg(
                (F.sum(score * F.col("chance")) + 1).alias("score"),
                F.max(F.when(is_self_loop, score)).alias("previous"),
                F.max(F.when(is_self_loop, F.col("jumps"))).alias("jumps"),
            )
        state = materialize(state)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest-path ``weight`` for all connected pairs of distinct nodes. Weights must be positive.

    Each hop extends only the paths that the previous hop improved, with no limit on path length. Paths are
    partitioned by source, so hops need no shuffle as long as the edges can be broadcast.
    """
    weight = F.col("weight")
    is_self_loop = F.col("leg") == 0
    paths = edges.select("source", "target", "weight", F.lit(True).alias("improved"))
    # Zero-weight self-loops carry every path forward; only improved paths also join to the real edges.
    self_loops = (
        edges.select("target")
        .distinct()
        .select("target", "target", F.lit(0), F.explode(F.lit([False, True])))
    )
    next_hops = materialize(
        paths.union(self_loops).toDF("target", "next", "leg", "improved")
    )
    while not paths.filter("improved").isEmpty():
        # Set the partition count explicitly, because a hop is far more work than its input size suggests.
        paths = paths.repartition(get_shuffle_partitions(edges.sparkSession), "source")
        for _ in range(_HOPS_PER_PASS):
            paths = (
                paths.join(next_hops, ["target", "improved"])
                .filter(F.col("source") != F.col("next"))
                .select(
                    "source",
                    F.col("next").alias("target"),
                    "leg",
                    (weight + F.col("leg")).alias("weight"),
                )
                .groupBy("source", "target")
                .agg(
                    F.min(weight).alias("weight"),
                    F.min(F.when(is_self_loop, weight)).alias("known"),
                )
                .select(
                    "source",
                    "target",
                    "weight",
                    (~weight.eqNullSafe(F.col("known"))).alias("improved"),
                )
            )
        paths = materialize(paths)
    return paths.drop("improved")


def refine_communities(
    edges: DataFrame, initial: DataFrame, min_gain: float = 1e-5
) -> DataFrame:
    """Refine assignments (``node``, ``community``) until no single move raises modularity by more than ``min_gain``.

    ``edges`` must list every undirected edge in both directions and contain no self-loops. Returns each
    non-isolated node with its ``community``, its weighted degree as ``strength``, and the final ``modularity``.

    All improving moves are applied at once. Simultaneous moves can conflict, so a pass is accepted only if
    modularity increases; otherwise it is retried with the top half of the moves by gain, down to the single best.
    """
    # Zero-weight self-loops make each node's current community one of its candidates.
    self_loops = edges.select("source").distinct().select("source", "source", F.lit(0))
    edges = materialize(edges.select("source", "target", "weight").union(self_loops))
    total_strength = edges.agg(F.sum("weight").cast("double")).first()[0] or 1.0
    num_partitions = _estimate_task_count(edges)
    exceeds_min_gain = F.col("gain") > min_gain

    def evaluate(assignments: DataFrame) -> tuple[DataFrame, float, int]:
        scored = materialize(
            _with_best_moves(
                edges, assignments.repartition(num_partitions, "node"), total_strength
            )
        )
        return (
            scored,
            *scored.agg(
                F.zeroifnull(F.sum("contribution")), F.count_if(exceeds_min_gain)
            ).first(),
        )

    current, modularity, num_moves = evaluate(
        initial.join(edges, F.col("node") == F.col("source"), "left_semi")
    )
    while num_moves:
        moves = (
            current.orderBy(F.desc("gain"), "node")
            .limit(num_moves)
            .select("node", F.col("best").alias("chosen"))
        )
        proposed = current.join(moves, "node", "left").select(
            "node", F.coalesce("chosen", "community").alias("community")
        )
        trial = evaluate(proposed)
        if trial[1] > modularity + min_gain / 2:
            current, modularity, num_moves = trial
        else:
            num_moves //= 2
    return current.select(
        "node",
        "strength",
        "community",
        F.lit(round(modularity, 12)).alias("modularity"),
    )


def _with_best_moves(
    edges: DataFrame, assignments: DataFrame, total_strength: float
) -> DataFrame:
    """Compute each node's modularity ``contribution``, its ``best`` community and the ``gain`` from moving to it."""
    candidates = (
        assignments.select(
            F.col("node").alias("target"), F.col("community").alias("option")
        )
        .join(edges, "target", "left")
        .groupBy(F.col("source").alias("node"), "option")
        .agg(
            F.sum("weight").alias("tie"),
            F.bool_or(F.col("source") == F.col("target")).alias("own"),
        )
        .withColumn("volume", F.sum("tie").over(Window.partitionBy("option")))
        .withColumn("strength", F.sum("tie").over(Window.partitionBy("node")))
    )
    is_current = F.col("own")
    strength_share = F.col("strength") / total_strength
    modularity_term = (F.col("tie") - strength_share * F.col("volume")) / total_strength
    # Exclude the node's own strength from its current community's volume so that staying isn't penalised.
    score = F.when(
        is_current, modularity_term + strength_share * strength_share
    ).otherwise(modularity_term)
    return candidates.groupBy("node", "strength").agg(
        F.max(F.when(is_current, F.col("option"))).alias("community"),
        F.max(F.when(is_current, modularity_term)).alias("contribution"),
        F.max_by("option", F.struct(score, "option")).alias("best"),
        ((F.max(score) - F.max(F.when(is_current, score))) * 2).alias("gain"),
    )


def _estimate_task_count(edges: DataFrame) -> int:
    return edges.count() // _LINKS_PER_TASK + 1
