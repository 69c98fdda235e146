"""The rendering pipeline over the chart tables, as one lazily built plan.

``ChartPipeline`` names every intermediate result once (clean rows, valid
specs, palettes, the colored value table, ...). The properties return
DataFrames, not data: reusing the same DataFrame object lets Spark reuse one
shuffle for several consumers (``ReusedExchange``) instead of recomputing it.

Data moves in four places only: the version aggregation keyed on
(chart_id, id), the per-value aggregation keyed on (chart_id, value), the
range-partitioned ranking of values, and the join of the value table back to
the rows. Chart-level settings (size, per_col, label, fallback color) are
attached to the value table, which is far smaller than the rows, so the rows
are joined exactly once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.operators import encode, layout, markup, rows, specs as specs_ops
from tilecast.operators.catalog import clean_catalog
from tilecast.operators.palette import palette_problems, palette_sizes, resolved_palettes
from tilecast.sources.tables import ChartTables

# Fragments joined per block when assembling a document (cells have seq = 2 * id,
# so a block covers about half as many rows).
DOCUMENT_BLOCK = 8192
# Tasks that documents are dealt out to at most. Up to this number Spark streams rows to
# their shuffle files; beyond it, it would first copy each into a buffer.
DOCUMENT_TASKS = 200
# Documents of at least this many bytes are huge: they are joined and written apart from the others. A cell
# takes about CELL_BYTES besides its value and link.
HUGE_DOCUMENT, CELL_BYTES = 1 << 26, 140
# Joining or writing a huge document takes several times its size, the memory of about this many cores.
HUGE_CORES = 4
# Text that a task writes at most when it is given several huge documents, as writers may hold them all.
HUGE_TASK_BYTES = 1 << 30


def joined_text(*order: str) -> Column:
    """The last column of a group's rows as lines, in the order of the columns.

    The texts are held once, and once more in the result, whose size is known in advance: that of a huge chart fills gigabytes.
    """
    return F.concat_ws("\n", F.array_sort(F.collect_list(F.struct(*order))).getField(order[-1]))


def huge_at_once(spark: SparkSession) -> int:
    """How many tasks may hold a huge document at the same time."""
    return max(1, spark.sparkContext.defaultParallelism // HUGE_CORES)


def huge_tasks(sizes: dict[int, int], at_once: int) -> dict[int, int]:
    """The task of each huge document, numbered from 0: each, largest first, goes to the task with the least text."""
    loads = [0] * min(len(sizes), max(at_once, -(-sum(sizes.values()) // HUGE_TASK_BYTES)))
    tasks = {}
    for chart_id in sorted(sizes, key=lambda c: (-sizes[c], c)):
        tasks[chart_id] = loads.index(min(loads))
        loads[tasks[chart_id]] += sizes[chart_id]
    return tasks


def huge_tasks(sizes: dict[int, int], n_cores: int) -> dict[int, int]:
    """The task of each huge document, numbered from 0: each, largest first, goes to the task with the least text."""
    loads = [0] * min(len(sizes), max(1, n_cores // HUGE_CORES, -(-sum(sizes.values()) // HUGE_TASK_BYTES)))
    tasks = {}
    for chart_id in sorted(sizes, key=lambda c: (-sizes[c], c)):
        tasks[chart_id] = loads.index(min(loads))
        loads[tasks[chart_id]] += sizes[chart_id]
    return tasks


def task_of(tasks: dict[int, int]) -> Column:
    """The task of a row's chart, NULL for one that has none."""
    pairs = (F.lit(x).cast("long") for pair in tasks.items() for x in pair)
    return F.try_element_at(F.create_map(*pairs), F.col("chart_id")).cast("int")


def dealt_documents(documents: DataFrame, tasks: dict[int, int]) -> DataFrame:
    """``documents`` dealt out anew, each as one value without its parts.

    A task that joins a huge document holds its parts until the next one. Writers copy a value
    several times over, for which there would be no room left beside them. The number of tasks is fixed, as
    Spark would otherwise put several huge documents into one task: well compressed, they look small.
    Those with ``tasks`` of their own go there: Spark starts the first tasks first, and on different executors.
    """
    n_tasks = min(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), DOCUMENT_TASKS)
    by_chart = F.xxhash64("chart_id")
    if not tasks:
        return documents.repartition(n_tasks, by_chart)
    n_first = max(tasks.values()) + 1
    n_others = max(1, min(n_tasks, DOCUMENT_TASKS - n_first))
    other = (F.pmod(by_chart, F.lit(n_others)) + n_first).cast("int")
    return documents.repartitionById(n_first + n_others, F.coalesce(task_of(tasks), other))


class ChartPipeline:
    """All derived tables of one rendering run over ``tables``.

    ``mode`` forces one ranking mode for all charts ('first' or 'frequent');
    by default each chart uses its configured mode. ``cutoff`` keeps only rows
    landed at or before that time. ``charts`` (a DataFrame of chart_id)
    restricts the run to those charts.
    """

    def __init__(
        self,
        tables: ChartTables,
        mode: str | None = None,
        cutoff=None,
        charts: DataFrame | None = None,
        clean: DataFrame | None = None,
        cell_rows: DataFrame | None = None,
    ):
        if mode is not None and mode not in encode.MODES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {encode.MODES}")
        self.tables = tables
        self.mode = mode
        self.cutoff = cutoff
        self.charts = charts
        self._clean = clean
        self._cell_rows = cell_rows
        self._rows_needed = False

    def _restrict(self, df: DataFrame) -> DataFrame:
        return df if self.charts is None else df.join(self.charts, "chart_id", "left_semi")

    @cached_property
    def landed(self) -> DataFrame:
        landed = self.tables.chart_rows
        if self.cutoff is not None:
            landed = rows.rows_as_of(landed, self.cutoff)
        return self._restrict(landed)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean current rows; given directly when they are maintained elsewhere (e.g. by a stream)."""
        if self._clean is not None:
            return self._restrict(self._clean)
        return rows.clean_rows(self.landed)

    @cached_property
    def clean_table(self) -> DataFrame:
        """The clean rows written once, for the steps that read them more than once."""
        return materialize(self.clean.select("chart_id", "id", "value", "url"))

    @cached_property
    def stats(self) -> DataFrame:
        """One row per (chart, value) of the clean rows: first_id, n_rows (materialized once).

        When row-level outputs were asked for first, the clean rows are written
        once and both this table and the row join read them; otherwise they are
        aggregated straight into this table and never written.
        """
        source = self.clean_table if self._rows_needed else self.clean
        return materialize(encode.value_stats(source))

    @cached_property
    def chart_counts(self) -> DataFrame:
        """chart_id, n_rows for every chart with clean rows, summed from the per-value table."""
        return self.stats.groupBy("chart_id").agg(F.sum("n_rows").cast("long").alias("n_rows"))

    @cached_property
    def canvas_counts(self) -> DataFrame:
        """chart_id, n_rows of the rows drawn as cells (the clean rows unless others are given)."""
        if self._cell_rows is None:
            return self.chart_counts
        drawn_rows = self._cell_rows.join(self.chart_counts.select("chart_id"), "chart_id", "left_semi")
        return drawn_rows.groupBy("chart_id").agg(F.count(F.lit(1)).alias("n_rows"))

    @cached_property
    def specs(self) -> DataFrame:
        return self._restrict(specs_ops.valid_specs(self.tables.chart_specs))

    @cached_property
    def catalog(self) -> DataFrame:
        return clean_catalog(self.tables.color_sets, self.tables.colors)

    @cached_property
    def palettes(self) -> DataFrame:
        return materialize(resolved_palettes(self.specs, self.tables.color_sets, self.tables.colors))

    @cached_property
    def palette_problems(self) -> DataFrame:
        return palette_problems(self.specs, self.tables.color_sets, self.chart_counts.select("chart_id"))

    @cached_property
    def drawn(self) -> DataFrame:
        """Charts with clean rows, a valid spec and a palette, with all their chart-level settings."""
        settings = self.specs.select("chart_id", "mode", "size", "per_col", "others_label").join(
            palette_sizes(self.palettes), "chart_id"
        )
        return materialize(
            layout.canvas_of(self.canvas_counts.join(settings, "chart_id")).join(settings, "chart_id")
        )

    @cached_property
    def values(self) -> DataFrame:
        """The colored value table: one row per (chart, value) of drawn charts."""
        stats = self.stats
        settings = self.drawn.select(
            "chart_id", "mode", "others_label", "n_slots", "others_color", "size", "per_col"
        )
        return materialize(encode.colored_values(stats, settings, self.palettes, self.mode))

    @cached_property
    def colored(self) -> DataFrame:
        """Every clean row of a drawn chart with its rank, slot, color, label, fill and chart settings."""
        if self._cell_rows is None:
            self._rows_needed = True
            cell_rows = self.clean_table
        else:
            cell_rows = self._cell_rows.select("chart_id", "id", "value", "url")
        return encode.join_back(
            cell_rows,
            self.values,
            ["rank", "slot", "color", "is_other", "label", "fill", "size", "per_col"],
        )

    def color_rows(self) -> DataFrame:
        return self.colored.select(*encode.COLORED_COLUMNS)

    @cached_property
    def legend(self) -> DataFrame:
        return layout.legend_entries(self.values, self.drawn)

    def style_rules(self, safe: bool = True) -> DataFrame:
        return markup.style_rules(self.values, self.drawn, safe)

    def legend_markup(self, safe: bool = True) -> DataFrame:
        return markup.legend_markup(self.legend, self.drawn, safe)

    @cached_property
    def cells(self) -> DataFrame:
        return layout.with_cells(self.colored)

    def cell_markup(self, safe: bool = True) -> DataFrame:
        c = F.col
        return self.cells.select(
            "chart_id", "id",
            markup.cell_markup_column(
                c("chart_id"), c("value"), c("url"), c("x"), c("y"), c("size"),
                c("slot"), c("is_other"), c("label"), safe,
            ).alias("markup"),
        )

    def fragments(self, safe: bool = True) -> DataFrame:
        """Every drawn chart's document as ordered rows: chart_id, section, seq, markup."""
        self._rows_needed = self._cell_rows is None  # the cells need the rows, so they are cleaned once and written
        last_slot = self.values.where(F.col("color").isNotNull()).groupBy("chart_id").agg(
            F.max("slot").alias("_last")
        )
        closing = self.drawn.join(last_slot, "chart_id", "left").withColumn(
            "_fallback_seq", F.coalesce(F.col("_last"), F.lit(0)) + 1
        )
        header = self.drawn.select(
            "chart_id", F.lit(1).cast("long").alias("section"), F.lit(1).cast("long").alias("seq"),
            markup.header_markup(F.col("width"), F.col("height")).alias("markup"),
        )
        fixed = self.drawn.select(
            "chart_id",
            F.inline(F.array(*[
                F.struct(F.lit(sec).cast("long").alias("section"), F.lit(text).alias("markup"))
                for sec, text in [
                    (3, markup.DEFS_CLOSE), (5, markup.SVG_CLOSE), (6, markup.LEGEND_OPEN), (8, markup.DIV_CLOSE)
                ]
            ])),
        ).select("chart_id", "section", F.lit(1).cast("long").alias("seq"), "markup")
        fallback_seq = closing.select("chart_id", "_fallback_seq")

        def ordered(df: DataFrame, section: int) -> DataFrame:
            return df.join(fallback_seq, "chart_id").select(
                "chart_id", F.lit(section).cast("long").alias("section"),
                F.coalesce(F.col("slot"), F.col("_fallback_seq")).cast("long").alias("seq"), "markup",
            )

        styles = ordered(self.style_rules(safe), 2)
        legend = ordered(self.legend_markup(safe), 7)
        c = F.col
        cell = F.struct(
            (c("id") * 2).alias("seq"),
            markup.cell_markup_column(
                c("chart_id"), c("value"), c("url"), c("x"), c("y"), c("size"),
                c("slot"), c("is_other"), c("label"), safe,
            ).alias("markup"),
        )
        tick = F.when(
            layout.is_tick(c("id"), c("per_col")),
            F.struct(
                (c("id") * 2 + 1).alias("seq"),
                layout.tick_markup(c("x"), layout.tick_number(c("id"), c("per_col"))).alias("markup"),
            ),
        )
        # each row yields its cell and, every fifth column, its tick, in one pass over the rows
        per_row = self.cells.select(
            "chart_id", F.inline(F.filter(F.array(cell, tick), lambda f: f.isNotNull()))
        ).select("chart_id", F.lit(4).cast("long").alias("section"), "seq", "markup")
        return header.unionByName(styles).unionByName(fixed).unionByName(per_row).unionByName(legend)

    @cached_property
    def empty(self) -> DataFrame:
        """Valid charts without clean rows, with their empty message as the document."""
        return self.specs.join(self.chart_counts, "chart_id", "left_anti").select(
            "chart_id", F.col("empty_message").alias("html")
        )

    @cached_property
    def huge_documents(self) -> dict[int, int]:
        """The charts with huge documents and about how many bytes each has. They are few: each has its share of the text."""
        if self._cell_rows is not None:  # a sample of each chart
            return {}
        n_bytes = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("value", "url")), F.lit(CELL_BYTES))
        sizes = self.clean_table.groupBy("chart_id").agg(F.sum(n_bytes).alias("n_bytes"))
        huge = sizes.where(F.col("n_bytes") >= HUGE_DOCUMENT).join(self.drawn, "chart_id", "left_semi")
        return {r.chart_id: r.n_bytes for r in huge.collect()}

    def documents(self, safe: bool = True) -> DataFrame:
        """One document per valid chart: the drawing, or the empty message for a chart without rows."""
        frags = self.fragments(safe).withColumn(
            "_block", F.floor(F.col("seq") / F.lit(DOCUMENT_BLOCK)).cast("long")
        )
        # level 1: ordered blocks of at most DOCUMENT_BLOCK fragments, spread over tasks
        blocks = frags.groupBy("chart_id", "section", "_block").agg(joined_text("seq", "markup").alias("_text"))
        # level 2: a chart's few block texts, in order
        def joined(blocks: DataFrame) -> DataFrame:
            return blocks.groupBy("chart_id").agg(joined_text("section", "_block", "_text").alias("html"))

        tasks = huge_tasks(self.huge_documents, blocks.sparkSession.sparkContext.defaultParallelism)
        if not tasks:
            return dealt_documents(joined(blocks).unionByName(self.empty), tasks)
        # the parts of huge documents are written first, so that those of one task can be joined apart from the others
        is_huge = F.col("chart_id").isin(*tasks)
        parts = materialize(blocks.where(is_huge).withColumn("_task", task_of(tasks)), "_task")
        huge = [joined(parts.where(F.col("_task") == task)).coalesce(1) for task in sorted(set(tasks.values()))]
        # the others are joined before, in a stage of their own, and only pass by while the huge ones fill the memory
        others = dealt_documents(joined(blocks.where(~is_huge)).unionByName(self.empty), {})
        return dealt_documents(reduce(DataFrame.unionByName, [*huge, others]), tasks)

    def document_lines(self, safe: bool = True) -> DataFrame:
        """The same documents as ordered rows, for writers that never hold a whole one: chart_id, section, seq, markup."""
        first = F.lit(1).cast("long")
        empty = self.empty.select("chart_id", first.alias("section"), first.alias("seq"), F.col("html").alias("markup"))
        return self.fragments(safe).unionByName(empty)

    def left_out(self) -> DataFrame:
        """Charts not rendered, with the reason: invalid spec reasons and unknown or shared set names."""
        invalid = self._restrict(specs_ops.spec_problems(self.tables.chart_specs))
        return invalid.unionByName(self.palette_problems)
