"""Legends that readers can rely on: colors that stay, and colors that can be told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilecast.config import materialize, passing_tables
from tilecast.functions.ranking import rank_within
from tilecast.functions.text import is_hex_color

#: Distance below which two legend colors are hard to tell apart.
TOO_CLOSE = 10.0


def stable_slots(known: DataFrame, top: DataFrame, palettes: DataFrame) -> DataFrame:
    """chart_id, value, slot, color, kept: the legend of ``top`` with as few changes to ``known`` as possible.

    Both hold chart_id, value and slot. Values in both keep the slot they are known by.
    The others take the free slots of the palette, lowest first, in the order of
    their slots in ``top``. NULL is a value like any other. A chart has no more values here than
    its palette has slots.
    """
    old = known.select(F.col("chart_id").alias("_chart"), F.col("value").alias("_value"), F.col("slot").alias("_slot"))
    matched = top.join(old, (top["chart_id"] == old["_chart"]) & top["value"].eqNullSafe(old["_value"]), "left")
    matched = matched.select("chart_id", "value", "slot", "_slot")
    colors = palettes.where(F.col("slot").isNotNull()).select("chart_id", "slot", "color")
    taken = matched.where("_slot IS NOT NULL").select("chart_id", F.col("_slot").alias("slot"))
    in_order = Window.partitionBy("chart_id").orderBy("slot")
    free = colors.join(taken, ["chart_id", "slot"], "left_anti").withColumn("_turn", F.row_number().over(in_order))
    new = matched.where("_slot IS NULL").withColumn("_turn", F.row_number().over(in_order)).select("chart_id", "value", "_turn")
    kept = matched.where("_slot IS NOT NULL").select("chart_id", "value", F.col("_slot").alias("slot")).join(colors, ["chart_id", "slot"])
    columns = ["chart_id", "value", "slot", "color"]
    return kept.select(*columns, F.lit(True).alias("kept")).unionByName(
        new.join(free, ["chart_id", "_turn"]).select(*columns, F.lit(False).alias("kept"))
    )


def _perceptual(color: Column) -> Column:
    """The point of a '#rrggbb' color in CIE L*a*b* space, where distance is how different colors look."""

    def light(at: int) -> Column:
        c = F.conv(F.substring(color, at, 2), 16, 10).cast("double") / 255
        return F.when(c <= 0.04045, c / 12.92).otherwise(F.pow((c + 0.055) / 1.055, F.lit(2.4)))

    def root(t: Column) -> Column:
        return F.when(t > 0.008856, F.cbrt(t)).otherwise(7.787 * t + 16 / 116)

    r, g, b = light(2), light(4), light(6)
    u = root((0.4124 * r + 0.3576 * g + 0.1805 * b) / 0.9505)
    v = root(0.2126 * r + 0.7152 * g + 0.0722 * b)
    w = root((0.0193 * r + 0.1192 * g + 0.9505 * b) / 1.089)
    return F.array(116 * v - 16, 500 * (u - v), 200 * (v - w))


def palette_contrast(entries: DataFrame, limit: float = TOO_CLOSE) -> DataFrame:
    """Pairs of entries of one legend whose colors are nearer than ``limit``.

    chart_id, slot_a, slot_b, color_a, color_b, distance; the fallback entry is always b, with a NULL slot.
    Only entries of one chart meet, so the work grows with the legends and not with the number of
    colors that all charts use. Colors are sorted into bands of lightness as wide as the
    limit, and only neighbouring bands are compared, which keeps long legends cheap.
    """
    points = entries.where(is_hex_color(F.col("color"))).select("chart_id", "slot", "color", _perceptual(F.lower("color")).alias("at"))
    band = F.floor(F.get("at", F.lit(0)) / limit)
    a = points.where("slot IS NOT NULL").select(
        "chart_id", F.col("slot").alias("slot_a"), F.col("color").alias("color_a"), F.col("at").alias("from"),
        F.explode(F.array(band - 1, band, band + 1)).alias("band"),
    )
    b = points.select("chart_id", F.col("slot").alias("slot_b"), F.col("color").alias("color_b"), "at", band.alias("band"))
    squares = [F.pow(F.get("from", F.lit(k)) - F.get("at", F.lit(k)), F.lit(2)) for k in range(3)]
    found = a.join(b, ["chart_id", "band"]).where("slot_b IS NULL OR slot_a < slot_b").withColumn("distance", F.sqrt(sum(squares[1:], squares[0])))
    return found.where(F.col("distance") < limit).select("chart_id", "slot_a", "slot_b", "color_a", "color_b", "distance")


def shared_slots(top: DataFrame, catalog: DataFrame) -> DataFrame:
    """value, n_charts, slot, color: one slot per value of ``top`` (chart_id, value) on all charts.

    Values of one chart have different slots. Values are served by the number
    of their charts, then by text, NULL last, and each gets the lowest slot that no value
    served before it has on any of its charts. Colors are those of the usable set with the most.

    All values choose at once, from what the ones before them hold at the time, and choose again until
    nothing changes. The first values are right at once, and each round settles at least those that wait for settled
    ones only, so the result is that of serving them one by one. A chart has no more values here than its palette has
    slots, and what a value on many charts must avoid is gathered as a set of slots.

    The slots held are shuffled, never broadcast: their files are far smaller than the rows in memory, and
    each round would send them through the driver again.
    """
    members = top.select("chart_id", "value").withColumn("key", F.struct(F.col("value").isNull(), F.coalesce("value", F.lit(""))))
    charts = members.groupBy("key").agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("n_charts"))
    values = materialize(rank_within(charts, [], [F.col("n_charts").desc(), F.col("key")], name="turn"))
    on_chart = Window.partitionBy("chart_id").orderBy("turn")
    with passing_tables(top.sparkSession) as write:
        placed = write(members.join(values.hint("merge"), "key").select("chart_id", "turn", F.row_number().over(on_chart).cast("long").alias("slot")))
        held = write(placed.groupBy("turn").agg(F.max("slot").alias("slot")))
        members = placed.drop("slot")
        before = F.collect_set("slot").over(on_chart.rowsBetween(Window.unboundedPreceding, -1))
        free = F.array_except(F.sequence(F.lit(1).cast("long"), F.size("taken") + F.lit(1).cast("long")), "taken")
        while True:
            avoided = members.join(held.hint("merge"), "turn").withColumn("before", before).select("turn", "slot", F.explode_outer("before").alias("taken"))
            chosen = avoided.groupBy("turn").agg(F.first("slot").alias("last"), F.collect_set("taken").alias("taken"))
            held = write(chosen.select("turn", "last", F.array_min(free).alias("slot")))
            if held.where("slot != last").isEmpty():
                break
            held = held.drop("last")
        slots = materialize(held.select("turn", "slot"))
    largest = catalog.orderBy(F.col("n_colors").desc(), "color_set_id").limit(1)
    colors = largest.select(F.posexplode("colors").alias("at", "color")).select((F.col("at") + 1).cast("long").alias("slot"), "color")
    return values.join(slots.hint("merge"), "turn").join(colors, "slot", "left").select("value", "n_charts", "slot", "color")
