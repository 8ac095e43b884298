"""Weighted PageRank by power iteration on DataFrames."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from hopboard.operators.skew import JoinSalter, find_hot_keys, lookup_join
from hopboard.session import session_settings, task_count
from hopboard.storage import cached, materialize

# Iterations chained into one Spark job between materializations.
ITERATIONS_PER_PASS = 11
# Rescaling in early passes removes the slowest-decaying error; later, unscaled iterations converge on any graph.
RESCALED_PASSES = 4
MIN_LINKS_PER_TASK = 30_000


def _build_transitions(nodes: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Return link probabilities (``chance``), plus a self-loop per node with its teleport probability (``jump``)."""
    out_weights = links.groupBy("node").agg(F.sum("weight").alias("outflow"))
    transition_prob = damping * col("weight") / col("outflow")
    teleport_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    edges = lookup_join(links, out_weights, ["node"]).select(
        "node", "target", transition_prob.alias("chance")
    )
    self_loops = nodes.join(out_weights, "node", "left").select(
        "node",
        col("node").alias("target"),
        lit(0.0).alias("chance"),
        teleport_prob.alias("jump"),
    )
    return edges.unionByName(self_loops, allowMissingColumns=True)


def _run_iteration(
    state: DataFrame, transitions: DataFrame, salter: JoinSalter
) -> DataFrame:
    contributions = transitions.join(
        salter.copy(state.select("node", "visits")).hint("shuffle_hash"), salter.keys
    )
    return contributions.groupBy(col("target").alias("node")).agg(
        expr("1 + sum(visits * chance) AS visits"),
        expr("max(visits) FILTER (WHERE jump IS NOT NULL) AS earlier"),
        expr("max(jump) AS jump"),
    )


def page_rank(
    nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from materialized ``links`` (``node``, ``target``, ``weight``).

    The random walk follows a link with probability ``damping``. Otherwise, or from a dangling node, it teleports
    to a random node. Teleportation is uniform in both cases, so the scores are proportional to the solution of
    ``visits = 1 + damping * inflow`` and an iteration needs no global sum. The algorithm stops when the largest
    relative change in one iteration is at most ``tolerance``.
    """
    spark = nodes.sparkSession
    salter = JoinSalter(find_hot_keys(links, ["node"]), ["node"])
    transitions = materialize(_build_transitions(nodes, links, damping))
    num_partitions = min(
        task_count(spark), 1 + transitions.count() // MIN_LINKS_PER_TASK
    )
    # Pin the partitioning of the links so each iteration shuffles only contributions and reuses the generated code.
    iteration_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.codegen.useIdInClassName": "false",
    }
    state = transitions.filter(isnotnull("jump")).select(
        "node", lit(1.0).alias("visits"), "jump"
    )
    partitioned_transitions = salter.spread(transitions).repartition(
        num_partitions, *salter.keys
    )
    max_delta = None

    with session_settings(spark, iteration_conf), cached(partitioned_transitions):
        for finished_passes in count():
            total, scale_factor = state.selectExpr(
                "sum(visits)", "count(*) / sum(visits * jump)"
            ).first()
            if total is None or (max_delta is not None and max_delta <= tolerance):
                return state.select("node", (col("visits") / lit(total)).alias("score"))
            if finished_passes < RESCALED_PASSES:
                state = state.withColumn("visits", col("visits") * scale_factor)
            for _ in range(ITERATIONS_PER_PASS):
                state = _run_iteration(state, partitioned_transitions, salter)
            state = materialize(state)
            max_delta = state.selectExpr("max(abs(1 - earlier / visits))").first()[0]
