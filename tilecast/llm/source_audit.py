"""How the wording of each source of a corpus differs from that of the others in its language."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.llm.arrays import mix
from tilecast.llm.perfect_hash import PerfectHash
from tilecast.llm.terms import LETTERS, codes, terms, text_counts

#: A language keeps the terms that at least so many of its documents have.
FEWEST_DOCUMENTS = 30
#: Ranks of terms that are reported for a source.
TOP_TERMS = 50
#: Terms of a shard on average, and bytes of the shards that one pass over the texts looks up.
SHARD_TERMS, PASS_BYTES = 1 << 16, 1 << 26
#: Bytes of counters of a task; it passes its counts on before it would need more.
COUNTER_BYTES = 1 << 26
#: Cells of the table of shares that one task compares.
TABLE_CELLS = 1 << 17
_SCALE = 1_000_000_000


def _by_value(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple[tuple[str, ...], pa.Array]]:
    """The texts of a batch for each combination of values of the columns."""
    table = pa.Table.from_batches([batch]).append_column("_row", pa.array(np.arange(len(batch))))
    for group in table.group_by(columns).aggregate([("_row", "list")]).to_pylist():
        yield tuple(group[c] for c in columns), batch.column("text").take(pa.array(group["_row_list"]))


def frequent_terms(docs: DataFrame, fewest: int) -> DataFrame:
    """lang, term, code of the terms that at least `fewest` documents of the language have, counted exactly."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (lang,), texts in _by_value(batch, ["lang"]):
                for part in terms(texts, LETTERS):
                    n = np.bincount(text_counts(part)[1], minlength=len(part.words))
                    columns = [pa.array([lang] * len(n), pa.string()), part.words.cast(pa.string()), pa.array(codes(part.words).view(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "code", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term string, code bigint, n bigint")
    return found.groupBy("lang", "term").agg(F.min("code").alias("code"), F.sum("n").alias("n")).where(F.col("n") >= fewest).drop("n")


def _numbered(kept: DataFrame, shards: int) -> DataFrame:
    """The kept terms with their shard and slot; the row of slot 0 carries the shard's hash."""

    def number(table: pa.Table) -> pa.Table:
        hashed = PerfectHash(table.column("term").combine_chunks())
        table = table.take(pa.array(hashed.order))
        index = pa.array([pickle.dumps(hashed), *[None] * (len(table) - 1)], pa.binary())
        return table.append_column("slot", pa.array(np.arange(len(table)))).append_column("hash", index)

    placed = kept.select("lang", "term", F.pmod("code", F.lit(shards)).alias("shard"))
    return materialize(placed.groupBy("lang", "shard").applyInArrow(number, "lang string, term string, shard bigint, slot bigint, hash binary"))


def _recount(docs: DataFrame, terms_of: DataFrame, shards: int) -> DataFrame:
    """lang, source, shard, slot, n: how often each source uses each kept term."""
    hashes = terms_of.where("hash IS NOT NULL").select("lang", "shard", "hash", F.octet_length("hash").alias("bytes"))
    passes, room = [[]], PASS_BYTES
    for row in hashes.select("lang", "shard", "bytes").orderBy("lang", "shard").toLocalIterator():
        if row.bytes > room and passes[-1]:
            passes.append([])
            room = PASS_BYTES
        passes[-1].append((row.lang, row.shard))
        room -= row.bytes
    schema = "lang string, source string, shard bigint, slot bigint, n bigint"

    def one_pass(wanted: list[tuple[str, int]]) -> DataFrame:
        chosen = hashes
        if len(passes) > 1:
            first, last = (F.struct(F.lit(lang).alias("lang"), F.lit(shard).cast("long").alias("shard")) for lang, shard in (wanted[0], wanted[-1]))
            chosen = hashes.where(F.struct("lang", "shard").between(first, last))
        known: dict[str, dict[int, PerfectHash]] = {}
        for row in chosen.collect():  # PASS_BYTES in all
            known.setdefault(row.lang, {})[row.shard] = pickle.loads(row.hash)
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counters: dict[tuple[str, str, int], np.ndarray] = {}

            def results() -> Iterator[pa.RecordBatch]:
                for (lang, source, shard), n in counters.items():
                    slots = np.flatnonzero(n)
                    same = [pa.array([x] * len(slots), t) for x, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(slots), pa.array(n[slots])], ["lang", "source", "shard", "slot", "n"])
                counters.clear()

            for batch in batches:
                for (lang, source), texts in _by_value(batch, ["lang", "source"]):
                    of_lang = shared.value.get(lang, {})
                    for part in terms(texts, LETTERS) if of_lang else ():
                        n = np.bincount(part.index, minlength=len(part.words))
                        place = codes(part.words).view(np.int64) % shards
                        for shard in np.unique(place).tolist():
                            if shard not in of_lang:
                                continue
                            if (lang, source, shard) not in counters:
                                if sum(c.nbytes for c in counters.values()) + 8 * len(of_lang[shard]) > COUNTER_BYTES:
                                    yield from results()
                                counters[lang, source, shard] = np.zeros(len(of_lang[shard]), np.int64)
                            here = np.flatnonzero(place == shard)
                            slots = of_lang[shard].find(part.words.take(pa.array(here)))
                            counters[lang, source, shard][slots[slots >= 0]] += n[here[slots >= 0]]
            yield from results()

        return docs.mapInArrow(count, schema)

    found = reduce(DataFrame.union, map(one_pass, passes))
    return materialize(found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")))


def _share(n: Column) -> Column:
    """The smoothed share of a term used n times, in billionths, exact for any count."""
    everything = F.greatest(F.col("total") + 5 * F.col("kept"), F.lit(1))
    return F.call_function("div", (n + 5).cast("decimal(20,0)") * _SCALE, everything) + 1


def source_divergence(docs: DataFrame, fewest: int = FEWEST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: which sources of a language differ, and by which terms.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in
    lower case. A language keeps those in at least `fewest` of its documents.
    A first pass counts documents by term; the kept terms get slots in perfect
    hashes, and a second pass adds up uses by slot for each source. A term
    used n times has the share 1 + floor(10^9 (n + 5) / (all uses of kept terms + 5 kept terms)).

    Rows of part `pair` give, for each other source of the language, the sum
    of the differences of all shares. Rows of part `term` give the `top` terms that the source
    uses most above the share in the whole language. Ranks go by falling value,
    then by item.

    Needs text, lang and source. Nulls count as empty strings, which are a
    language and a source like any other. A source without terms has uses of 0 throughout.
    An empty table gives no rows. Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = materialize(frequent_terms(docs, fewest))
    shards = max(1, -(-kept.count() // SHARD_TERMS))
    terms_of = _numbered(kept, shards)
    counts = _recount(docs, terms_of, shards)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = materialize(groups.select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept"))))

    by = ["lang", "source", "part", "item", "value"]
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept"))
    usual = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
    usual = usual.select("lang", "shard", "slot", _share(F.col("n")).alias("usual"))
    own = counts.join(groups, ["lang", "source"]).select("lang", "source", "shard", "slot", _share(F.col("n")).alias("share"))
    above = own.join(usual, ["lang", "shard", "slot"]).where("share > usual").join(terms_of.drop("hash"), ["lang", "shard", "slot"])
    telling = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    telling = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    others = groups.select("lang", F.col("source").alias("item"))
    apart = groups.join(others, "lang").where("source != item").join(_distances(own, groups, shards), ["lang", "source", "item"], "left")
    pairs = apart.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))
    return pairs.select(*by, "rank").union(telling.select(*by, "rank"))


def _distances(own: DataFrame, groups: DataFrame, shards: int) -> DataFrame:
    """lang, source, item, value: the summed differences of two sources of a language, both ways round.

    The shares of all sources are laid out in tables of some terms each. A
    source has a row in every table of its language, so that terms that it never uses count too.
    """
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, min(SHARD_TERMS, TABLE_CELLS // most))
    cells = own.select("lang", "shard", F.expr(f"slot div {width}").alias("block"), F.expr(f"slot % {width}").alias("place"), "source", "share")
    unused = groups.select("lang", "source", _share(F.lit(0)).alias("share"))
    rows = cells.select("lang", "shard", "block").distinct().join(unused, "lang").select("lang", "shard", "block", F.lit(-1).cast("long").alias("place"), "source", "share")

    def compare(table: pa.Table) -> pa.Table:
        source = table.column("source").combine_chunks().dictionary_encode()
        row, names = source.indices.to_numpy(), source.dictionary
        place, share = table.column("place").to_numpy(), table.column("share").to_numpy()
        base = np.zeros(len(names), np.int64)
        base[row[place < 0]] = share[place < 0]
        # a term that no source here uses is not part of the table
        used, column = np.unique(place[place >= 0], return_inverse=True)
        shares = np.repeat(base[:, None], len(used), axis=1)
        shares[row[place >= 0], column] = share[place >= 0]
        a, b = np.triu_indices(len(names), 1)
        value = np.concatenate([np.abs(shares[k + 1 :] - shares[k]).sum(axis=1) for k in range(len(names))])
        lang = pa.array([table.column("lang")[0].as_py()] * 2 * len(a), pa.string())
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(np.tile(value, 2))], ["lang", "source", "item", "value"])

    tables = cells.union(rows).groupBy("lang", "shard", "block")
    found = tables.applyInArrow(compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergent_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The divergence of every source of the corpus."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
