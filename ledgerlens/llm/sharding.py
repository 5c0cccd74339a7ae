"""Training shards of near-equal size that never split a group of equal texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNITS = 1 << 14  # ordered atomic groups; the most that one row holds while cuts are searched
CELLS = 256  # independently numbered parts of a shard
ROW_BYTES = 16  # framing counted for every row


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _unit(text: str) -> Column:
    """Position in the shard order: the leading bits of the text's hash, so equal texts share it."""
    return F.shiftrightunsigned(F.xxhash64(text_or_empty(text)), 50).cast("long")


def shard_cuts(units: DataFrame, shards: int) -> list[int]:
    """First unit of every shard after the first, for ``units`` (unit, size).

    A binary search finds the smallest capacity at which a greedy pass over the
    ordered sizes needs no more than ``shards`` shards. The cuts then keep every
    shard within that capacity and as close as possible to an equal share of what
    is left: a shard may close early only where the rest still fits. Sizes are one
    array of at most ``UNITS`` entries, folded by SQL functions in one row; the
    caller gets at most ``shards - 1`` numbers."""
    def need(sizes: Column, capacity: Column) -> Column:
        return F.aggregate(
            sizes, F.struct(F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("load")),
            lambda s, x: F.when(s.load + x["size"] > capacity, F.struct((s.n + 1).alias("n"), x["size"].alias("load")))
            .otherwise(F.struct(s.n.alias("n"), (s.load + x["size"]).alias("load"))), lambda s: s.n)

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s.low + s.high) / 2)
        fits = need(F.col("sizes"), middle) <= shards
        return F.struct(F.when(fits, s.low).otherwise(middle + 1).alias("low"),
                        F.when(fits, middle).otherwise(s.high).alias("high"))

    row = (units.agg(F.array_sort(F.collect_list(F.struct(F.col("unit").cast("long").alias("unit"),
                                                          F.col("size").cast("long").alias("size")))).alias("sizes"),
                     F.max("size").cast("long").alias("largest"), F.sum("size").cast("long").alias("total"))
           .where("total is not null")
           .withColumn("low", F.greatest("largest", F.ceil(F.col("total") / shards)))
           .withColumn("steps", F.sequence(F.lit(0), F.ceil(F.log2(F.col("largest") + 2.0)).cast("int")))
           .withColumn("capacity", F.aggregate(
               "steps", F.struct(F.col("low"), (F.col("low") + F.col("largest")).alias("high")), halve, lambda s: s.high)))

    # Filling shards from the end gives, for each number of last shards, the earliest unit they can start at.
    no_units = F.array().cast("array<long>")
    earliest = F.aggregate(
        F.reverse("sizes"), F.struct(F.lit(0).cast("long").alias("load"), F.lit(None).cast("long").alias("at"), no_units.alias("starts")),
        lambda s, x: F.when(s.load + x["size"] > F.col("capacity"),
                            F.struct(x["size"].alias("load"), x.unit.alias("at"), F.concat(s.starts, F.array(s["at"])).alias("starts")))
        .otherwise(F.struct((s.load + x["size"]).alias("load"), x.unit.alias("at"), s.starts.alias("starts"))),
        lambda s: s.starts)

    def place(s: Column, x: Column) -> Column:
        closed = F.size(s.cuts)
        rest_fits = x.unit >= F.coalesce(F.try_element_at(F.col("earliest"), shards - 1 - closed), F.lit(0))
        full = s.load + x["size"] > F.col("capacity")
        fair = (s.load > 0) & (s.load + x["size"] / 2 > s.left / (shards - closed))
        close = (closed < shards - 1) & (full | fair & rest_fits)
        return F.when(close, F.struct(x["size"].alias("load"), (s.left - s.load).alias("left"),
                                      F.concat(s.cuts, F.array(x.unit)).alias("cuts"))
                      ).otherwise(F.struct((s.load + x["size"]).alias("load"), s.left.alias("left"), s.cuts.alias("cuts")))

    cuts = (row.withColumn("earliest", earliest).select(F.aggregate(
        "sizes", F.struct(F.lit(0).cast("long").alias("load"), F.col("total").alias("left"), no_units.alias("cuts")),
        place, lambda s: s.cuts).alias("cuts"))).first()
    return list(cuts[0]) if cuts else []


def shard_documents(documents: DataFrame, shards: int = 40, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The documents with size (UTF-8 bytes plus 16 per row), shard (from 0) and
    slot (position in the shard, gapless from 0).

    Rows are ordered by a hash of their text, which keeps equal texts together,
    and the order is cut into contiguous shards whose largest is as small as the
    groups allow. One group larger than an equal share fills a shard of its own;
    with fewer groups than shards, the last shards stay empty. A null text counts
    as empty. Repeated rows each get a slot. Columns named size, shard or slot are
    replaced, all others are kept; an empty table stays empty."""
    size = F.octet_length(text_or_empty(text_column)).cast("long") + ROW_BYTES
    units = documents.select(_unit(text_column).alias("unit"), size.alias("size")).groupBy("unit").agg(F.sum("size").alias("size"))
    cuts = shard_cuts(units, shards)
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (_unit(text_column) >= cut).cast("int")
    cell, start = (free_name(documents, n) for n in ("cell", "start"))
    placed = (documents.withColumns({"size": size, "shard": shard, "slot": F.lit(None).cast("long")})
              .withColumn(cell, F.pmod(F.xxhash64(F.col(id_column)), F.lit(CELLS))))
    starts = (placed.groupBy("shard", cell).count()  # at most CELLS rows a shard
              .select("shard", cell, (F.sum("count").over(Window.partitionBy("shard").orderBy(cell)) - F.col("count")).alias(start)))
    within = Window.partitionBy("shard", cell).orderBy(id_column, _order_key(text_column))
    return (placed.withColumn("slot", F.row_number().over(within).cast("long") - 1)
            .join(F.broadcast(starts), ["shard", cell])
            .withColumn("slot", F.col("slot") + F.col(start))
            .select(*[c for c in documents.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot"))


def _order_key(text: str) -> Column:
    return F.xxhash64(text_or_empty(text))


def free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name
