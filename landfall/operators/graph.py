"""Company graphs: parent hierarchies and duplicate groups.

Both are iterative joins over node tables with one row per company. Each
round's state is written to the shared folder and read back, which cuts the
plan's lineage and survives the loss of executors; the number of rounds
grows with the logarithm of the path length (pointer jumping).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _persist(df: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/step-{step:04d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def company_nodes(companies: DataFrame) -> DataFrame:
    """Distinct non-null company keys."""
    return companies.select(F.col("company_uuid").alias("node")).filter(
        F.col("node").isNotNull()
    ).distinct()


def parent_links(companies: DataFrame) -> DataFrame:
    """Each company's parent: the smallest parent key, other than itself, that is a company."""
    nodes = company_nodes(companies)
    links = companies.select(
        F.col("company_uuid").alias("node"), F.col("parent_company_uuid").alias("parent")
    ).filter(
        F.col("node").isNotNull() & F.col("parent").isNotNull() & (F.col("node") != F.col("parent"))
    )
    links = links.join(nodes.withColumnRenamed("node", "parent"), "parent", "left_semi")
    best = links.groupBy("node").agg(F.min("parent").alias("parent"))
    return nodes.join(best, "node", "left")


def hierarchy_roots(companies: DataFrame, folder: str) -> DataFrame:
    """Each company's top-level parent and depth; companies on or into a cycle are flagged.

    Pointer jumping: every round a node's pointer jumps to its pointer's
    pointer and the distances add, so a path of length d resolves in about
    log2(d) rounds. A path longer than the number of companies must loop.
    """
    parents = parent_links(companies)
    n_nodes = parents.count()
    state = parents.select(
        "node",
        F.col("parent").alias("ptr"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    )
    state = _persist(state, folder, 0)
    # Only companies still on their way are joined and written again.
    moving = ~F.col("done") & (F.col("dist") <= n_nodes)
    settled, live = state.filter(~moving), state.filter(moving)
    step = 0
    while live.limit(1).count() > 0:
        step += 1
        targets = settled.unionByName(live).select(
            F.col("node").alias("t_node"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"))
        at_root = F.col("t_ptr").isNull()
        moved = _persist(live.join(targets, F.col("ptr") == F.col("t_node")).select(
            "node",
            F.coalesce("t_ptr", "ptr").alias("ptr"),
            F.when(at_root, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            at_root.alias("done"),
        ), folder, step)
        settled, live = settled.unionByName(moved.filter(~moving)), moved.filter(moving)
    return settled.select(
        F.col("node").alias("company_uuid"),
        F.when(F.col("done"), F.coalesce(F.col("ptr"), F.col("node"))).alias("root_uuid"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


def duplicate_edges(companies: DataFrame) -> DataFrame:
    """Undirected links between a company and the company it duplicates."""
    nodes = company_nodes(companies)
    links = companies.select(
        F.col("company_uuid").alias("a"), F.col("duplicate_with_uuid").alias("b")
    ).filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    links = links.join(nodes.withColumnRenamed("node", "b"), "b", "left_semi")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def duplicate_groups(companies: DataFrame, folder: str) -> DataFrame:
    """Connected groups of companies linked by duplicate-of references.

    Minimum-label propagation with pointer jumping: each round a node takes
    the smallest label among itself and its neighbours, then the label of
    that label. The group id is the smallest key of the group.
    """
    edges = _persist(duplicate_edges(companies), folder, 0)
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = _persist(labels, folder, 1)
    step = 1
    while True:
        step += 1
        neighbour = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("n_label")
        )
        prop = labels.join(neighbour.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("n_label"), F.col("label"))).alias("label")
        )
        jump = prop.alias("p").join(
            prop.select(F.col("node").alias("j_node"), F.col("label").alias("j_label")),
            F.col("p.label") == F.col("j_node"), "left",
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("j_label"), F.col("label"))).alias("label"))
        new = _persist(jump, folder, step)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("company_uuid"), F.col("label").alias("group_id"), "group_size"
    )
