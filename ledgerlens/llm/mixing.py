"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

TOP_UPS = 3  # further rows that bring a source closer to its target
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Adds a weight to each source: the given ones in turn, by code point order, null last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (order % len(weights) + 1).cast("int")))


def flattened_weights(sources: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Adds weights that grow more slowly than the sources, so small ones gain and large ones lose share."""
    return sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)).cast("double"), F.lit(exponent)))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds each source's target to ``sources`` (source, source_size, weight).

    The total size is shared by weight. Sources that would repeat more than
    ``max_epochs`` times are clamped there and their excess is shared among the
    others until none is above. Clamping always proceeds in the order of cap per
    weight, so one pass with running sums over the sources reaches the same end."""
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, everything = (order.rowsBetween(Window.unboundedPreceding, -1),
                                 order.rowsBetween(0, Window.unboundedFollowing),
                                 order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    clamped = cap <= F.col("level") * F.col("weight")
    return (sources.withColumn("level", level)
            .withColumn("open_level", F.max(F.when(~clamped, F.col("level"))).over(everything))
            .withColumn("target", F.when(clamped, cap).otherwise(F.least(cap, F.col("open_level") * F.col("weight"))))
            .drop("level", "open_level"))


def _fraction_ends(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to every target which rows get one repetition more than the whole ones.

    The rows of a source are in a seeded random order. The fraction of an epoch
    that is left takes rows from its start while they fit, then the largest further
    rows that still fit, and last the row whose size comes nearest to the remainder. Sums over slices of the order find
    the slice in which the fraction ends, so only that slice is ordered row by row."""
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = (targets.withColumn("whole", whole)
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    of_source = F.col("source").eqNullSafe(F.col("key"))
    slices = rows.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key").orderBy("slice")) - F.col("size")
    ends = (slices.withColumn("before", before).join(targets, of_source)
            .where("before <= rest and rest < before + size")
            .select("source", F.col("slice").alias("end_slice"), (F.col("rest") - F.col("before")).alias("room")))
    run = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    last = (rows.join(ends, of_source & (F.col("slice") == F.col("end_slice")))
            .withColumn("run", run).where("run <= room")
            .groupBy("source").agg(F.max("draw").alias("last_draw"), F.max("run").alias("used"))
            .withColumnRenamed("source", "key"))
    ends = stored(ends.join(last, of_source, "left")
                  .select("source", "end_slice", "last_draw", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room"),
                          F.array().cast("array<long>").alias("extra")), "mix_ends")
    for step in range(TOP_UPS):
        miss = F.abs(F.col("size") - F.col("room"))
        fits = (miss < F.col("room")) if step == TOP_UPS - 1 else (F.col("size") <= F.col("room")) & (F.col("size") > 0)
        best = (rows.join(ends, of_source).where(~_in_fraction() & fits)
                .groupBy("source").agg(F.min_by(F.struct("draw", "size"), F.struct(miss, "draw")).alias("best"))
                .withColumnRenamed("source", "key"))
        ends = stored(ends.join(best, of_source, "left")
                      .select("source", "end_slice", "last_draw",
                              (F.col("room") - F.coalesce("best.size", F.lit(0))).alias("room"),
                              F.when(F.col("best").isNull(), F.col("extra"))
                              .otherwise(F.concat("extra", F.array("best.draw"))).alias("extra")), "mix_ends")
    ends = ends.withColumnRenamed("source", "key")
    return targets.join(ends, of_source, "left").drop("key", "room", "rest")


def _in_fraction() -> Column:
    """Whether a row (slice, draw) belongs to its source's fraction of an epoch."""
    return ((F.col("slice") < F.col("end_slice")) | F.array_contains("extra", F.col("draw"))
            | ((F.col("slice") == F.col("end_slice")) & F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))))


def mix_sources(documents: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cyclic_weights,
                max_epochs: float = 3.0, seed: int = 1, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents with size (words), source_size, target (words the mix wants
    from the source) and copies (how often the mix takes the document).

    ``weigh`` adds a weight to a table (source, source_size). The mix has as many
    words as the input. No source, and so no document, is taken more than
    ``max_epochs`` times. The same seed and input give the same mix. A null source
    is a source of its own; null and blank texts have size 0. Rows repeated in id
    and text are taken alike. Columns with the names of the added ones are
    replaced; an empty table stays empty."""
    size = word_count(text_column)
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    rows = stored(documents.select(F.col(source_column).alias("key"), size.alias("size"), draw.alias("draw"),
                                   F.shiftright(draw, 52).alias("slice")), "mix_rows")
    sources = rows.groupBy(F.col("key").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = stored(fill_targets(weigh(sources), max_epochs), "mix_targets")
    plan = stored(_fraction_ends(rows, targets), "mix_plan")

    added = {"size", "source_size", "target", "copies"}
    kept = [F.col(f"d.{c}") for c in documents.columns if c not in added]
    d = documents.withColumns({"size": size, "copies": draw}).alias("d")
    more = ((F.shiftright("d.copies", 52) < F.coalesce("p.end_slice", F.lit(1 << 12)))
            | ((F.shiftright("d.copies", 52) == F.col("p.end_slice")) & (F.col("d.copies") <= F.col("p.last_draw")))
            | F.array_contains("p.extra", F.col("d.copies")))
    return (d.join(plan.alias("p"), F.col(f"d.{source_column}").eqNullSafe(F.col("p.source")))
            .select(*kept, "d.size", "p.source_size", "p.target",
                    (F.col("p.whole") + F.coalesce(more, F.lit(False)).cast("long")).alias("copies")))
