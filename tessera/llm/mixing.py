"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.session import bounded_broadcast

#: Documents in one slice of a leaf, and the times that a document may be used.
SLICE_DOCS, EPOCHS = 5000, 4
#: Weights follow the tokens to this power, which lifts small sources and languages.
FLATTENING = 0.7


def share_budget(leaves: DataFrame, levels: list[str], total: float, epochs: int = EPOCHS) -> DataFrame:
    """Divide ``total`` tokens among the leaves of a tree by their ``weight``; adds ``budget``.

    ``leaves`` has a row per leaf: a column per level from the root down, ``tokens`` and
    ``weight``. From the top, each node's budget is divided among its children by their
    weights. A child takes at most ``epochs`` times its tokens; what it leaves goes to its
    siblings first, and to its parent's siblings only when the whole family is full.
    """
    size = F.when(F.col("weight") > 0, F.col("tokens") * float(epochs)).otherwise(0.0)
    family = leaves.select(F.struct().alias("parent"), F.lit(float(total)).alias("given")).limit(1)
    for depth in range(1, len(levels) + 1):
        parent, own = F.struct(*levels[: depth - 1]), F.struct(*levels[:depth])
        children = leaves.groupBy(parent.alias("parent"), own.alias("own")).agg(F.sum(size).alias("size"), F.sum("weight").alias("weight"))
        children = children.join(family, "parent") if depth > 1 else children.crossJoin(F.broadcast(family.select("given")))
        # Children fill up in order of size per weight. The first that doesn't sets the rate of all behind it.
        order = Window.partitionBy("parent").orderBy(F.when(F.col("weight") > 0, F.col("size") / F.col("weight")).asc_nulls_last(), "own")
        before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rate = (F.col("given") - before) / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        children = children.withColumns({"at": F.row_number().over(order), "rate": F.when(F.col("weight") > 0, rate).otherwise(0.0)})
        full = (F.col("weight") > 0) & (F.col("rate") * F.col("weight") >= F.col("size"))
        first = F.min(F.when(~full, F.struct("at", "rate"))).over(Window.partitionBy("parent"))
        family = children.select(F.col("own").alias("parent"), F.when(full, F.col("size")).otherwise(first["rate"] * F.col("weight")).alias("given"))
    return leaves.withColumn("parent", F.struct(*levels)).join(family, "parent").drop("parent").withColumnRenamed("given", "budget")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weight: Column, total: float | None = None, epochs: int = EPOCHS,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``doc``, with ``leaf``, ``n_tokens`` and ``copies``: the
    times that each row is in the mixture.

    ``levels`` are the levels of the tree, from the root down, and ``weight`` is an expression of
    them and of the leaf's ``tokens``, counted as words. ``total`` is the size of the
    mixture, by default that of ``docs``. Each epoch takes a leaf's documents in an order of
    its own, set by hashes of id and ``seed``. A leaf's budget goes to whole epochs first and
    then to the beginning of the next, up to the document that reaches it.

    Null and empty texts have no tokens and come as often as their neighbours in the order.
    Null levels are leaves of their own. Rows repeated with their id stay together. A leaf may hold
    most rows: only one slice of it, of about ``SLICE_DOCS`` documents, is ever sorted.
    """
    if set(levels) & {"tokens", "docs", "weight", "parent", "given"}:
        raise ValueError("levels can't be called tokens, docs, weight, parent or given")
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), F.struct(*[c.alias(k) for k, c in levels.items()]).alias("leaf"),
                       F.col(id_col).alias("id"), tokens.alias("n_tokens"))
    counted = stored(rows.select("leaf", "id", "n_tokens"), "token_counts")
    leaves = counted.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("docs")).select("leaf.*", "tokens", "docs").withColumn("weight", weight.cast("double"))
    total = counted.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0] if total is None else total
    names = list(levels)
    used = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    budgets = stored(share_budget(leaves, names, total, epochs).select(
        F.struct(*names).alias("leaf"), "budget", used.alias("epochs"), (F.col("budget") - used * F.col("tokens")).alias("rest"),
        F.ceil(F.col("docs") / SLICE_DOCS).alias("slices")), "budgets")

    order = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed), "epochs"), 1)
    placed = counted.join(bounded_broadcast(budgets, 100_000), "leaf").select("leaf", "n_tokens", "rest", order.alias("order"), F.floor(order / 2.0**63 * F.col("slices")).alias("slice"))
    running = Window.partitionBy("leaf").orderBy("slice")
    slices = placed.groupBy("leaf", "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest")).withColumn("until", F.sum("tokens").over(running))
    last = slices.filter("until >= rest AND until - tokens < rest").select("leaf", "slice", (F.col("rest") - F.col("until") + F.col("tokens")).alias("left"))
    inside = Window.partitionBy("leaf").orderBy("order")
    cut = (placed.join(last, ["leaf", "slice"]).withColumn("until", F.sum("n_tokens").over(inside))
           .filter("until - n_tokens < left").groupBy("leaf").agg(F.max("order").alias("cut")))
    plan = stored(budgets.join(cut, "leaf", "left"), "mixture")
    return rows.join(bounded_broadcast(plan, 100_000), "leaf").select(
        "doc", "leaf", "n_tokens", (F.col("epochs") + F.when(order <= F.col("cut"), 1).otherwise(0)).alias("copies"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by family of sources (its name without the last digit), language and source."""
    levels = {"family": F.regexp_replace("source", r"\d$", ""), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, F.pow("tokens", F.lit(FLATTENING)))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is in a mixture of the corpus' size that lifts small sources."""
    mixed = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc.doc_id", "leaf.*", "n_tokens", "copies")
