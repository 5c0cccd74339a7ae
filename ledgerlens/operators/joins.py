"""Joins on a key of which a few values hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 8  # tasks at least that the rows of one key are dealt to


def join_busy_keys(few: DataFrame, many: DataFrame, key: str, row_id: str, how: str = "inner",
                   parts: int = PARTS) -> DataFrame:
    """Joins ``few`` rows per key with possibly very ``many``, dealing each key's many
    rows over ``parts`` tasks by ``row_id``; the few are repeated in each.

    A grouping by the key that follows a plain join happens in the same task, which
    then gets all rows of the key, and keeps adaptive execution from splitting it.
    Here the grouping combines its rows first and shuffles only the results. With
    ``how='left'``, a row of ``few`` comes once without a partner for every part that
    has none, so group by its key afterwards."""
    dealt = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(many.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)).cast("int")), [key, "_part"], how).drop("_part")
