"""Mixing sources to target shares of words by entropy balancing.

Each source has a target number of words. Sources differ in how long their documents are, so
taking more of one would also shift the mix towards its lengths; each class of lengths is
therefore to keep its share of all words. Among all rates at which documents could be taken,
the wanted ones stay closest, in relative entropy, to given base rates while they meet the
targets of the sources, and those of the length classes as far as these allow.

The dual of that problem is convex, with a multiplier for each source and each class; a
document's rate is its base rate times the exponential of both, up to a cap. Newton steps
find the multipliers from totals that Spark groups by source and class. Rates then become whole
copies from the longest document to the shortest, each making good what the ones before
it took too much or too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import stored

#: Documents that are rounded together; a larger source is cut by hash.
ROUNDED = 50_000
#: How strongly the multipliers of length classes are held to zero, in parts of their targets.
SOFT = 0.5
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source.

    Sources in code point order, null last, take the weights in turn and divide ``share``
    times all words by them. None gets over ``cap`` times its size; what it leaves goes to
    the others by weight. So all targets are the smaller of the cap and weight times one
    common level, which is found from running totals over the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    level = Window.orderBy("fill", F.col("source").asc_nulls_last())
    totals = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
               .withColumn("most", cap * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight"))
               .withColumn("full", F.sum("most").over(level) - F.col("most"))
               .withColumn("open", F.sum("weight").over(totals) - F.sum("weight").over(level) + F.col("weight"))
               .withColumn("level", (share * F.sum("source_size").over(totals) - F.col("full")) / F.col("open"))
               .withColumn("level", F.min(F.when(F.col("fill") >= F.col("level") * (1 - 1e-12),
                                                 F.struct(F.row_number().over(level).alias("place"), "level"))).over(totals)["level"]))
    target = F.least("most", F.col("weight") * F.coalesce("level", F.lit(float("inf"))))
    return sources.select("source", "source_size", target.alias("target"))


def _by_class(values: dict[int, float]) -> Column:
    """The value of a row's length class."""
    pairs = F.create_map(*(F.lit(x) for pair in (values or {0: 0.0}).items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, F.col("length_class")), F.lit(0.0))


def balanced_multipliers(sizes: DataFrame, targets: DataFrame, cap: float, rounds: int = 40) -> tuple[DataFrame, dict[int, float]]:
    """``source`` and its ``multiplier``, and the multiplier of each length class, by Newton steps.

    ``sizes`` has ``source``, ``size``, ``length_class`` and ``base``, each document's rate before
    balancing. Each step moves every class (there are at most 64) and every source by its own Newton
    step on the logarithm of its words, the sources also making good what the classes move. The
    classes' multipliers are held back by ``SOFT``, since sources at their cap may leave
    no room for them. Once they hardly move, further steps make the sources exact.
    """
    cells = stored(sizes.where("size > 0").groupBy("source", "length_class", "base").agg(F.sum("size").alias("size")), "mixing-cells")
    words = {r.length_class: r.size for r in cells.groupBy("length_class").agg(F.sum("size").alias("size")).orderBy("length_class").collect()}
    n, mu, moving = len(words), np.zeros(len(words)), bool(words)
    goal = np.array(list(words.values()), float) / max(sum(words.values()), 1) * (targets.agg(F.sum("target")).first()[0] or 0.0)
    now = stored(targets.where("target > 0").select(F.col("source").alias("s"), "target", F.lit(0.0).alias("multiplier")), "multipliers")
    for turn in range(rounds if n else 0):
        rate = F.col("base") * F.exp(F.col("multiplier") + _by_class(dict(zip(words, mu.tolist()))))
        taken, slope = F.col("size") * F.least(rate, F.lit(cap)), F.when(rate < cap, F.col("size") * rate).otherwise(0.0)
        by_class = lambda value: F.array(*(F.sum(F.when(F.col("length_class") == c, value).otherwise(0.0)) for c in words))
        sums = stored(cells.join(now, F.col("source").eqNullSafe(F.col("s"))).groupBy("s", "target", "multiplier").agg(
            F.sum(taken).alias("taken"), F.sum(slope).alias("slope"), by_class(taken).alias("taken_by"), by_class(slope).alias("slope_by")), "mixing-sums")
        step = np.zeros(n)
        if moving:
            row = sums.agg(*(F.array(*(F.sum(F.col(c)[i]) for i in range(n))) for c in ("taken_by", "slope_by"))).first()
            taken, slope = (np.maximum(np.array(x, float), 1e-9) for x in row)
            step = (np.log(goal / taken) - SOFT * mu) / (slope / taken + SOFT)
            step = np.clip(step - np.average(step, weights=goal), -1, 1)  # what moves all classes alike is the sources' part
            moving = (turn < 2 or np.abs(step).max() > 0.05) and turn < rounds // 4
        off = F.abs(F.col("taken") / F.col("target") - 1)
        pushed = F.aggregate(F.zip_with("slope_by", F.array(*map(F.lit, step.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        own = F.when(F.col("slope") > 0, ((F.log("target") - F.log("taken")) * F.col("taken") - pushed) / F.col("slope")).when(off < 1e-9, 0.0).otherwise(-1.0)
        now = stored(sums.select("s", "target", F.when(F.lit(not step.any()) & (off < 1e-9), F.col("multiplier")).otherwise(
            F.col("multiplier") + F.greatest(F.least(own, F.lit(5.0)), F.lit(-5.0))).alias("multiplier"), off.alias("off")), "multipliers")
        mu = mu + step
        if not step.any() and now.agg(F.max("off")).first()[0] < 1e-9:
            break
        now = now.drop("off")
    return now.select(F.col("s").alias("source"), "multiplier"), dict(zip(words, mu.tolist()))


def whole_copies(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Each rate rounded up or down, so that the words taken keep to the words wanted."""
    copies, owed = np.zeros(len(sizes), np.int64), 0.0
    for k, (size, rate) in enumerate(zip(sizes.tolist(), rates.tolist())):
        owed += size * rate
        copies[k] = min(max(round(owed / size), int(rate)), -int(-rate // 1))
        owed -= size * copies[k].item()
    return copies


def _round(table: pa.Table) -> pa.Table:
    order = table.sort_by([("size", "descending"), ("tie", "ascending"), ("doc_id", "ascending")])
    copies = whole_copies(order["size"].to_numpy(), order["rate"].to_numpy())
    return order.select(["doc_id", "source", "text_hash", "size", "source_size", "target"]).append_column("copies", pa.array(copies))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                base: Column | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts words; ``taken`` is ``copies`` times ``size``. ``base`` is a document's
    rate before balancing, 1 if not given. Null and empty texts have no words and are
    never taken; null is a source like any other. Rows equal in id, text and source are one
    document. The same documents give the same plan. An empty table gives an empty plan.
    """
    rows = (docs.withColumn("base", F.lit(1.0) if base is None else base)
            .select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_hash"), "base",
                    F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
            .dropDuplicates(["doc_id", "source", "text_hash"])
            .withColumn("length_class", F.when(F.col("size") > 0, F.floor(F.log2("size"))).cast("int")))
    rows = stored(rows, "document-sizes")
    targets = stored(source_targets(rows, weights, share, cap), "targets")
    multipliers, pushes = balanced_multipliers(rows, targets, cap)
    rates = targets.join(multipliers.withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    counts = rows.groupBy("source").count().withColumnRenamed("source", "c")
    rates = rates.join(counts, F.col("source").eqNullSafe(F.col("c")), "left").drop("c").withColumnRenamed("source", "s")
    tie = F.xxhash64("doc_id", "text_hash")
    rate = F.coalesce(F.least(F.col("base") * F.exp(F.col("multiplier") + _by_class(pushes)), F.lit(cap)), F.lit(0.0))
    planned = (rows.join(rates, F.col("source").eqNullSafe(F.col("s"))).withColumn("tie", tie)
               .withColumn("part", F.pmod("tie", F.ceil(F.col("count") / ROUNDED))).withColumn("rate", F.round(rate, 9)))
    columns = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    taken = planned.where("size > 0 and rate > 0").groupBy("source", "part").applyInArrow(
        _round, "doc_id long, source string, text_hash long, size long, source_size long, target double, copies long")
    left = planned.where("size = 0 or rate = 0").select(*columns, F.lit(0).cast("long").alias("copies"))
    return taken.union(left).withColumn("taken", F.col("copies") * F.col("size"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """The documents of the mix, one row for each copy taken, with the columns of ``docs``."""
    plan = mixing_plan(docs, weights, share, cap).where("copies > 0").select("doc_id", "source", "text_hash", "copies").alias("plan")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash"))
    same = (F.col("row.doc_id").cast("long").eqNullSafe(F.col("plan.doc_id")) & F.col("row.source").eqNullSafe(F.col("plan.source"))
            & (F.col("hash") == F.col("text_hash")))
    return (rows.join(plan, same).dropDuplicates(["doc_id", "source", "text_hash"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
