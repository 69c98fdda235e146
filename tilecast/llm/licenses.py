"""Licence notices in text, found by their likeness to known wordings.

Everything here is a column expression, so the scan stays in Spark's own engine.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecast.llm.license_texts import TEMPLATES

LIKENESS = 0.8
#: Words that are frequent in any text, so that pairs with them tell little.
_FREQUENT = set("a an and any are as be by can for from general has in is it its may no not of on or other out that the this to under use used with".split())
_PLACE_BITS = 40


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _signs(grams: list[str], shape: float) -> list[str]:
    """The most telling bigrams of a wording, so many that a text like it can't miss them all."""
    often = Counter(grams)
    spare = len(often) - math.ceil(len(often) * shape - 1e-9)
    return sorted(often, key=lambda g: (often[g] > 1, len(_FREQUENT & set(g.split())), -len(g), g))[: spare + 1]


def _pairs(words: Column) -> Column:
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.concat_ws(" ", a, b))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, likeness: float = LIKENESS) -> DataFrame:
    """Spans of text that are licence notices: doc_id, start, n_words, license, score, notice.

    Texts and wordings are compared in lower case, every run of other characters
    than letters and digits being one space, so a notice may lie within a line or be wrapped over several.
    `start` counts the words before the notice, and `notice` holds its words. The score is the Dice coefficient of the
    two sets of word bigrams: twice the shared ones over the sum of both sizes.

    It reaches `likeness` only if at least a fixed share of the wording's bigrams is there, so
    one of its signs is, a few telling bigrams. Where a text has a sign, as many words as the
    wording has, or twice as many if that is more like it, are cut down to what lies between the first and the last
    bigram of the wording. Spans of too few or too many bigrams are dropped by size before they
    are compared. Of spans that overlap, the one that shares the most bigrams counts, then
    the higher score, then the first by name.

    Needs doc_id and text. A document without notices, also a null or empty
    one, has no row; repeated rows have their rows each.
    """
    wordings = [(name, grams) for name, text in (templates or TEMPLATES) if (grams := _bigrams(text))]
    if not wordings:
        raise ValueError("a template needs two words")
    shape = likeness / (2 - likeness)  # the smallest ratio of the sizes
    signs = [_signs(grams, shape) for _, grams in wordings]
    places: dict[str, list[int]] = {}
    for k, (_, grams) in enumerate(wordings):
        for sign in signs[k]:
            places.setdefault(sign, []).append((k << _PLACE_BITS) - grams.index(sign))
    known = F.array(*[
        F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, sorted(set(g)))).alias("grams"), F.lit(len(g)).alias("length"))
        for name, g in wordings
    ])
    by_sign = F.create_map(*[x for sign, at in places.items() for x in (F.lit(sign), F.array(*map(F.lit, at)))])

    clean = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))
    table = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _pairs(F.split(clean, " ")).alias("pairs"))
    # wording and place in one number: where the wording would begin, were the sign where it belongs
    begins = F.transform("pairs", lambda g, i: F.when(g.isin(list(places)), F.struct(g.alias("sign"), i.cast("long").alias("at"))))
    found = table.withColumn("begins", F.filter(begins, lambda b: b.isNotNull())).where(F.size("begins") > 0)
    begins = F.array_distinct(F.flatten(F.transform("begins", lambda b: F.transform(by_sign[b["sign"]], lambda p: p + b["at"] + (1 << _PLACE_BITS - 1)))))

    def around(code: Column, more: bool) -> Column:
        wording = F.shiftright(code, _PLACE_BITS).cast("int")
        length = F.get(known, wording)["length"]
        slack = F.floor(length / 2).cast("int") + 1 if more else F.lit(0)
        begin = (code.bitwiseAND((1 << _PLACE_BITS) - 1) - (1 << _PLACE_BITS - 1)).cast("int") - slack
        size = length + slack * 2 + F.least(begin, F.lit(0))
        first = F.greatest(begin, F.lit(0))
        near = F.slice("pairs", first + 1, F.greatest(size, F.lit(0)))
        return F.struct(code.alias("code"), wording.alias("wording"), first.alias("first"), near.alias("near"))

    both = F.flatten(F.transform("begins", lambda code: F.array(around(code, False), around(code, True))))
    regions = found.withColumn("begins", begins).select("doc_id", "row", F.explode(both).alias("r")).select(
        "doc_id", "row", "r.code", "r.first", "r.near", F.get(known, F.col("r.wording")).alias("known")
    )
    shared = F.transform("near", lambda g: F.array_contains("known.grams", g))
    bounds = regions.withColumn("shared", shared).select(
        "*", F.array_position("shared", True).cast("int").alias("low"), (F.size("near") - F.array_position(F.reverse("shared"), True) + 1).cast("int").alias("high")
    )
    spans = bounds.where("low > 0").select(
        "doc_id", "row", "code", "known", (F.col("first") + F.col("low") - 1).cast("long").alias("start"),
        F.slice("near", F.col("low"), F.col("high") - F.col("low") + 1).alias("span"),
    ).withColumn("grams", F.array_distinct("span"))
    n, m = F.size("grams"), F.size("known.grams")
    common = F.size(F.array_intersect("grams", "known.grams"))
    scored = spans.where((n >= m * shape - 1e-9) & (n * shape <= m + 1e-9)).select(
        "doc_id", "row", "code", "start", (F.size("span") + 1).cast("long").alias("n_words"), "known.license", common.alias("common"),
        (common * 2 / (n + m)).alias("score"),
        F.concat_ws(" ", F.substring_index(F.get("span", F.lit(0)), " ", 1), F.transform("span", lambda g: F.substring_index(g, " ", -1))).alias("notice"),
    ).where(F.col("score") >= likeness)

    closest = F.min(F.struct((-F.col("score")).alias("less"), (-F.col("common")).alias("more"), *scored.drop("row", "code").columns))
    scored = scored.groupBy("row", "code").agg(closest.alias("span")).select("row", "span.*")

    in_text = Window.partitionBy("row").orderBy("start", "n_words")
    reach = F.max(F.col("start") + F.col("n_words")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = scored.withColumn("apart", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
    groups = apart.withColumn("group", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.struct("more", "less", "license", "start", "n_words", "score", "notice")
    best = groups.groupBy("row", "group").agg(F.first("doc_id").alias("doc_id"), F.min(rank).alias("best"))
    return best.select("doc_id", *(f"best.{c}" for c in ("start", "n_words", "license", "score", "notice")))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All licence notices in the corpus."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
