"""Mixing of document sources to target weights by budgets in a tree of, say, domain, language and source.

A token budget goes down the tree by the weights of siblings. A branch takes no more than its documents give in
the allowed number of epochs; what it leaves goes to its siblings, and to the branches of an ancestor only when
all of these are full. Each leaf then takes its budget from the front of its documents, which every epoch orders
anew by a seed.

No step brings rows of a leaf together: an epoch orders hash buckets, then the documents within a bucket, so sums
by bucket and the documents of one bucket find the last one taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import cut_lineage

BUCKETS = 1024  # of a leaf; only one of them is sorted


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: the part of ``parent_budget`` for each node, by ``weight`` and at most its ``capacity``.

    Siblings are filled in the order in which rising budgets would fill them, so the sums before a node tell
    whether it is full and what the others share.
    """
    siblings = Window.partitionBy(*parent)
    before = siblings.orderBy(F.col("capacity") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.col("parent_budget") - full) / F.greatest(open_weight, F.col("weight"))
    nodes = nodes.withColumn("level", level).withColumn("fills", F.col("level") * F.col("weight") >= F.col("capacity"))
    # Nodes that stay open share at the level of the first of them.
    shared = F.max(F.when(~F.col("fills"), F.col("level"))).over(siblings)
    budget = F.when(F.col("fills"), F.col("capacity")).otherwise(F.least(F.col("capacity"), shared * F.col("weight")))
    return nodes.withColumn("budget", F.greatest(budget, F.lit(0.0))).drop("level", "fills")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], total: float | None, epochs: int) -> DataFrame:
    """``budget`` and ``tokens`` for each leaf (``levels`` and ``tokens``).

    ``weights`` gives each level the weights of its names; a name without one has weight 1.
    """
    sized = leaves.withColumn("capacity", F.col("tokens") * float(epochs))
    wanted = F.coalesce(F.sum("tokens"), F.lit(0)).cast("double") if total is None else F.max(F.lit(float(total)))
    budgets = leaves.agg(wanted.alias("parent_budget"))
    above: list[str] = []
    for level, given in zip(levels, weights, strict=True):
        nodes = sized.groupBy(*above, level).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.join(budgets, above) if above else nodes.crossJoin(F.broadcast(budgets))  # the root is one row
        weight = F.coalesce(F.create_map(*(F.lit(x) for item in given.items() for x in item))[F.col(level)], F.lit(1.0)) if given else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight.cast("double")).withColumn("name", F.col(level))
        above = [*above, level]
        budgets = share_budget(nodes, above[:-1] or [F.lit(0)]).select(*above, F.col("budget").alias("parent_budget"))
    return leaves.join(budgets.withColumnRenamed("parent_budget", "budget"), levels)


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: list[dict[str, float]], tokens: Column,
                total: float | None = None, epochs: int = 4, seed: int = 17, id_col: str = "doc_id", epoch: str = "epoch") -> DataFrame:
    """The chosen rows of ``docs`` with all their columns, and the epoch (from 0) in which each was taken, in a column
    that ``epoch`` names and that ``docs`` must not have.

    ``levels`` names the levels of the tree from the root down and says how a row gets its branch there; a null
    branch is a branch of its own. ``tokens`` counts a row's tokens. ``total`` is the budget, by default all
    tokens there are. A leaf takes documents while its budget is not reached, so it goes over by less than one
    document; rows without tokens come along in every whole epoch. Rows that repeat an id and all else are taken
    together. An empty table gives an empty result.
    """
    names = [f"mix_{i}" for i in range(len(levels))]
    text = [c for c, kind in docs.dtypes if kind == "string"]
    dealt = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values(), strict=True)})
    dealt = dealt.withColumns({"mix_tokens": tokens.cast("long"), "mix_hash": F.xxhash64(F.lit(seed), id_col, *text)})
    dealt = dealt.withColumn("mix_bucket", F.pmod("mix_hash", F.lit(BUCKETS)))
    buckets = cut_lineage(dealt.groupBy(*names, "mix_bucket").agg(F.sum("mix_tokens").alias("n")))
    leaves = buckets.groupBy(*names).agg(F.sum("n").alias("tokens"))
    leaves = leaf_budgets(leaves, names, weights, total, epochs)
    leaves = leaves.withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1))
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")).select(*names, "whole", "rest")

    def place(column: str) -> Column:
        return F.xxhash64(F.lit(seed), "whole", column)

    def last_taken(rows: DataFrame, column: str, size: str) -> DataFrame:
        """Per leaf the last place that its rest reaches, and what of the rest is left for that place."""
        order = Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
        reached = rows.withColumn("place", place(column)).withColumn("before", F.sum(size).over(order) - F.col(size))
        taken = reached.where(F.col("before") < F.col("rest"))
        return taken.groupBy(*names).agg(F.max_by(F.struct("place", (F.col("rest") - F.col("before")).alias("left"), F.col(column).alias("at")), "place").alias("last"))

    cut = last_taken(buckets.join(leaves, names), "mix_bucket", "n")
    cut = leaves.join(cut, names, "left").select(*names, "whole", F.col("last.at").alias("cut_bucket"), F.col("last.place").alias("cut_place"), F.col("last.left").alias("rest"))
    cut = cut_lineage(cut)
    # Only the documents of each leaf's last bucket are put in order, by hash and size alone.
    edge = dealt.select(*names, "mix_bucket", "mix_hash", "mix_tokens").join(cut, names).where("mix_bucket = cut_bucket")
    edge = edge.groupBy(*names, "mix_hash").agg(F.sum("mix_tokens").alias("n"), F.first("whole").alias("whole"), F.first("rest").alias("rest"))
    final = last_taken(edge, "mix_hash", "n").select(*names, F.col("last.place").alias("cut_row"))
    plan = cut_lineage(cut.join(final, names, "left"))
    chosen = dealt.join(plan, names)
    bucket, row = place("mix_bucket"), place("mix_hash")
    partly = (bucket < F.col("cut_place")) | ((F.col("mix_bucket") == F.col("cut_bucket")) & (row <= F.col("cut_row")))
    times = (F.col("whole") + F.coalesce(partly, F.lit(False)).cast("long")).cast("int")
    taken = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    return chosen.select(*docs.columns, F.explode(taken).alias(epoch))
