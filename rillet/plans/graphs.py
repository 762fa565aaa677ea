"""Graph analytics over the message stream: communities and attention flow.

Both are iterative DataFrame jobs over aggregated edge tables (user-subject
pairs, subject-subject transitions), never over raw messages. A round
reads the previous round's table more than once, so the lineage is cut
with ``checkpoint()`` in the shared checkpoint folder after every round
(chaining rounds lazily would re-run earlier rounds exponentially often);
each checkpoint also checks convergence, and the loop runs until the
fixed point is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import scan
from rillet.plans.common import arrival, messages
from rillet.session import ensure_checkpoint_dir

EDGE_MIN_MESSAGES = 20
DAMPING = 0.85
TOLERANCE = 1e-13
ROUNDS_PER_CHECK = 1


def user_subject_edges(m: DataFrame, min_messages: int = EDGE_MIN_MESSAGES) -> DataFrame:
    """(user_id, subject) pairs where the user wrote at least ``min_messages`` on the subject."""
    return (
        m.groupBy("user_id", "subject")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_messages)
        .select("user_id", "subject")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every user in a user-subject graph, labelled by its smallest user id.

    Min-label propagation: a subject takes the smallest label of its users,
    a user the smallest label of its subjects, until nothing changes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("user_id").distinct().withColumn("label", F.col("user_id")).checkpoint()
    while True:
        current = labels
        for _ in range(ROUNDS_PER_CHECK):
            subj = edges.join(current, "user_id").groupBy("subject").agg(F.min("label").alias("label"))
            current = edges.join(subj, "subject").groupBy("user_id").agg(F.min("label").alias("label"))
        current = current.checkpoint()
        changed = current.join(labels.withColumnRenamed("label", "old"), "user_id").filter(
            F.col("label") != F.col("old")
        )
        labels = current
        if changed.isEmpty():
            return labels


def user_subject_components(spark: SparkSession, tables_dir: str, min_messages: int = EDGE_MIN_MESSAGES) -> DataFrame:
    """Users grouped into communities linked through subjects they write about often."""
    edges = user_subject_edges(messages(spark, tables_dir), min_messages)
    labels = connected_components(edges)
    sizes = (
        edges.join(labels, "user_id")
        .groupBy("label")
        .agg(
            F.count_distinct("user_id").alias("component_users"),
            F.count_distinct("subject").alias("component_subjects"),
        )
    )
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("component"), "component_users", "component_subjects"
    )


def subject_steps(m: DataFrame) -> DataFrame:
    """How often a user's message on subject ``dst`` followed one on ``src``, which is null for first messages.

    Every subject is a ``dst``. The previous subject of each message comes from a bucketed scan per
    user, so a hot user's messages are spread over many tasks.
    """
    prev = scan.prefix_scan(
        m.select("partition", "offset", "ts", "user_id", "subject"),
        ["user_id"],
        arrival(),
        scan.ts_bucket(F.col("ts"), scan.bucket_width(m.sparkSession)),
        {"prev_subject": scan.last(F.col("subject"))},
        inclusive=False,
        unique=["partition", "offset"],
    )
    return prev.groupBy(F.col("prev_subject").alias("src"), F.col("subject").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def transitions(steps: DataFrame) -> DataFrame:
    """Weighted edges (a, b): consecutive messages of a user on subjects a then b, a != b."""
    return steps.filter(F.col("src") != F.col("dst"))


def subject_transitions(m: DataFrame) -> DataFrame:
    return transitions(subject_steps(m))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Stationary scores of a weighted directed graph (``node``; ``src``, ``dst``, ``w``).

    Nodes without out-edges spread their score evenly over all nodes. What they hold is
    summed, with partial sums per task, along with the change that a round made.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left").checkpoint()
    size = nodes.count()
    held = F.sum(F.when(F.col("out_w").isNull(), F.col("score")))
    scores = nodes.select("node", "out_w", (F.lit(1.0) / size).alias("score")).checkpoint()
    dangling = scores.agg(held).first()[0] or 0.0
    while True:
        flow = (
            norm.join(scores.select(F.col("node").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping + damping * dangling) / size if size else 0.0
        score = F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
        current = scores.withColumnRenamed("score", "old").join(flow, "node", "left").select("node", "out_w", "old", score.alias("score"))
        current = current.checkpoint()
        delta, dangling = current.agg(F.max(F.abs(F.col("score") - F.col("old"))), F.coalesce(held, F.lit(0.0))).first()
        scores = current.drop("old")
        if delta is None or delta < TOLERANCE:
            return scores


def subject_transition_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects ranked by where users' attention flows (PageRank of subject transitions)."""
    ensure_checkpoint_dir(spark)
    steps = subject_steps(messages(spark, tables_dir, dedupe=False)).checkpoint()
    ranked = pagerank(steps.select(F.col("dst").alias("node")).distinct(), transitions(steps))
    return ranked.select(
        F.col("node").alias("subject"), "score", F.coalesce(F.col("out_w"), F.lit(0)).cast("long").alias("out_weight")
    )
