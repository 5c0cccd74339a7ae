"""Exact group medians without gathering a group into one task.

``percentile``/``median`` aggregates buffer every value of a group in one
aggregation buffer, and a rank window sorts a whole group in one task; both
break when one group holds a large share of the rows.  Here the median is
found in two passes of partial aggregates:

1. count values per (group, coarse bin) and locate, with a running sum over
   the small bin table, the bins holding the middle ranks;
2. count distinct values inside only those bins and pick the values at the
   middle ranks with a running sum over that (again small) table.

Only counts are shuffled; no pass holds more than the distinct values of one
bin of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, groups: Sequence[str], value: str, bin_width: int) -> DataFrame:
    """Median of the integer column ``value`` per group: the middle value,
    or the mean of the two middle values for an even count.  ``bin_width``
    is the coarse bin size in the value's unit.  Returns ``groups`` plus
    ``median`` (double) and ``n``."""
    g = list(groups)
    v = df.where(F.col(value).isNotNull()).select(
        *g, F.col(value).alias("_v"), F.floor(F.col(value) / bin_width).alias("_b"))
    bins = v.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    run = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    bins = (bins.withColumn("_cum", F.sum("_cnt").over(run))
            .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*g))))
    # middle ranks (1-based): equal for odd n, adjacent for even n
    ranks = bins.select("*", F.explode(F.array_distinct(F.array(
        F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))).alias("_r"))
    target = ranks.where((F.col("_cum") - F.col("_cnt") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
    target = target.select(*g, "_b", "_n", (F.col("_r") - (F.col("_cum") - F.col("_cnt"))).alias("_rb"))
    in_bins = (v.join(target.select(*g, "_b").distinct(), [*g, "_b"])
               .groupBy(*g, "_b", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    run_v = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    in_bins = in_bins.withColumn("_vcum", F.sum("_vc").over(run_v))
    picked = (target.join(in_bins, [*g, "_b"])
              .where((F.col("_vcum") - F.col("_vc") < F.col("_rb")) & (F.col("_rb") <= F.col("_vcum"))))
    agg = picked.groupBy(*g).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                 F.first("_n").alias("n"))
    return agg.select(*g, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias("median"),
                      F.col("n").cast("long").alias("n"))
