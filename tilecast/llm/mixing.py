"""Mix the sources of a corpus to target weights, by repeating and leaving out documents.

All of it is column expressions and grouped sums, so it stays in Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.functions.ranking import prefix_within, rank_within

#: Weights that the sources take in turn, the size of the mix by that of the corpus, and the most uses of a word.
WEIGHTS, SHARE, MOST = (5, 2, 1), 1.5, 2
#: A source's rates are settled when their words are this near to its target, in parts of it.
TOLERANCE = 1e-7
#: Newton steps between two writes of the multipliers.
STEPS = 4
#: Rates are added up in whole units, so that sums don't depend on their order.
_UNIT_BITS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, number, total, n, target: the words each source should give, from documents with `source` and `size`.

    Sources share `share` times all words by weight. None gives more than
    MOST times its own; what it can't give, the others share by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"))
    numbered = rank_within(totals, [], [F.col("source").asc_nulls_last()], name="number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = materialize(numbered.withColumn("weight", weight))
    words, free = weighed.agg(F.sum("total"), F.sum("weight")).first()
    goal = share * (words or 0)
    level, before = goal / (free or 1), None
    while level != before:  # it rises until no source is above its limit that wasn't before
        full = F.col("total") * MOST <= F.col("weight") * level
        given, free = weighed.agg(F.sum(F.when(full, F.col("total") * MOST)), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (goal - (given or 0)) / free if free else level, level
    return weighed.select("source", "number", "total", "n", F.least(F.col("total") * float(MOST), F.col("weight") * level).alias("target"))


def _rate(lean: Column, relative_size: Column) -> Column:
    """Uses of a document: 1 if its source leans neither way, and always between 0 and MOST."""
    return MOST / (1 + (MOST - 1) * F.exp(-lean * relative_size))


def balanced_rates(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """number, size, rate: how often to use a document of each size, so that every source meets its target.

    Of all rates that meet the targets, these stay closest to 1 in relative
    entropy. Then the odds of a document's uses are tilted exponentially, by its size times one
    multiplier for its source. The multipliers solve a convex problem without constraints,
    by Newton steps. Each step is one grouped sum over `classes`, the numbers of documents (`n`) by
    source number and size. A step that leaves the known bracket is halved instead.
    """
    sizes = classes.select("number", "size", F.col("n").alias("documents"))
    state = targets.where(F.col("total") > 0).select(
        "number", "total", "target", (F.col("total") / F.col("n")).alias("mean"), F.lit(0.0).alias("lean"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), (F.col("target") >= F.col("total") * MOST).alias("settled"),
    )
    relative = F.col("size") / F.col("mean")

    def step(state: DataFrame) -> DataFrame:
        rate = _rate(F.col("lean"), relative)
        words = F.col("documents") * F.col("size") * rate
        exact = "decimal(38,9)"  # such sums are the same in any order
        sums = sizes.join(state, "number").groupBy(*state.columns).agg(
            F.sum((words / F.col("total")).cast(exact)).cast("double").alias("given"),
            F.sum((words / F.col("total") * relative * (1 - rate / MOST)).cast(exact)).cast("double").alias("slope"),
        )
        gap = F.col("given") - F.col("target") / F.col("total")
        near = F.col("settled") | (F.abs(gap) <= TOLERANCE * F.col("target") / F.col("total"))
        low, high = F.when(gap < 0, F.col("lean")).otherwise(F.col("low")), F.when(gap > 0, F.col("lean")).otherwise(F.col("high"))
        newton = F.col("lean") - gap / F.greatest("slope", F.lit(1e-9))
        far = 2 * F.abs("lean") + 1
        halved = F.when(F.isnan(low + high) | (F.abs(low + high) == float("inf")), F.when(gap < 0, F.col("lean") + far).otherwise(F.col("lean") - far)).otherwise((low + high) / 2)
        moved = F.when((newton > low) & (newton < high) & (F.abs(newton - F.col("lean")) <= far), newton).otherwise(halved)
        stuck = F.when(near, True).otherwise((moved <= low) | (moved >= high))  # no number lies between them
        return sums.select("number", "total", "target", "mean", F.when(near | stuck, F.col("lean")).otherwise(moved).alias("lean"), low.alias("low"), high.alias("high"), (near | stuck).alias("settled"))

    while True:
        for _ in range(STEPS):
            state = step(state)
        state = materialize(state)
        if state.where("NOT settled").isEmpty():
            break
    full = F.col("target") >= F.col("total") * MOST
    rates = sizes.join(state, "number")
    return rates.select("number", "size", F.when(full, F.lit(float(MOST))).otherwise(_rate(F.col("lean"), relative)).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """doc_id, size, source_size, target, taken: how many words of each document the mix takes, repeats counted.

    Sources are ordered by code point, a null one last, and take the weights
    in turn (see `source_targets`). `balanced_rates` gives each document a
    rate from 0 to 2. Rates are rounded to whole copies along each source's
    documents from short to long, so that rounding errors cancel out. The
    copies of the longest document are cut to what the source still lacks.

    Needs doc_id, text and source. Words are runs of anything but ASCII white
    space; a null text has none. Every row counts, repeated ones too. An empty table gives no
    rows. The same rows give the same result in any order.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, share))
    known = targets.select(F.col("source").alias("_source"), "number")
    placed = sizes.join(known, sizes["source"].eqNullSafe(known["_source"])).select("doc_id", "number", "size")
    classes = materialize(placed.groupBy("number", "size").agg(F.count(F.lit(1)).alias("n")))
    rates = materialize(balanced_rates(classes, targets))

    one, half = 1 << _UNIT_BITS, 1 << (_UNIT_BITS - 1)
    units = F.greatest(F.round(F.coalesce("rate", F.lit(1.0)) * one).cast("long"), F.lit(1))
    rated = placed.join(rates, ["number", "size"], "left").select("doc_id", "number", "size", units.alias("units"))
    summed = prefix_within(rated, ["number"], [F.col("size"), F.col("doc_id")], "units", name="upto")
    copies = F.shiftright(F.col("upto") + half, _UNIT_BITS) - F.shiftright(F.col("upto") - F.col("units") + half, _UNIT_BITS)
    copied = summed.select("doc_id", "number", "size", "upto", (copies * F.col("size")).alias("words"))
    ends = copied.groupBy("number").agg(F.max("upto").alias("last"), (F.sum("words") - F.max_by("words", "upto")).alias("others"))
    ends = materialize(ends.join(targets.select("number", "total", "target"), "number"))
    lacking = F.least(F.greatest(F.round("target").cast("long") - F.col("others"), F.lit(0)), F.col("size") * MOST)
    taken = F.when(F.col("upto") == F.col("last"), lacking).otherwise(F.col("words"))
    return copied.join(ends, "number").select("doc_id", "size", F.col("total").alias("source_size"), "target", taken.alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the whole corpus."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
