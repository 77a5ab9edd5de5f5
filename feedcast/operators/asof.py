"""As-of matching: for each left row, the latest right row at or before its time,
within a tolerance.

Right rows are bucketed by ``floor(time / tolerance)``; a left row at time t
can only match rows in its own bucket or the one before, so it is joined to
those two buckets by an equi-join on (keys, bucket) and the latest candidate in
``[t - tolerance, t]`` wins. The match is exact for the tolerance, the join key
spreads a busy entity over its time buckets, and each left row meets a bounded
number of candidates (right rows are de-duplicated on (keys, time) first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_latest(left: DataFrame, right: DataFrame, keys, left_time: str, right_time: str, value: str,
                tolerance: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``value`` of the latest right row with the same keys and
    ``left_time - tolerance <= right_time <= left_time`` (null if none).

    ``left`` rows must be distinct (collapse copies into a count first).
    """
    keys = list(keys)
    tol = F.lit(int(tolerance))
    r = right.select(*keys, F.col(right_time).alias("_rt"), F.col(value).alias("_rv")).dropDuplicates(
        [*keys, "_rt"])
    r = r.withColumn("_b", F.floor(F.col("_rt") / tol))
    lb = F.floor(F.col(left_time) / tol)
    l_cols = left.columns
    exploded = left.withColumn("_b", F.explode(F.array(lb, lb - 1)))
    cond = [exploded[k] == r[k] for k in keys] + [
        exploded["_b"] == r["_b"], r["_rt"] <= exploded[left_time], r["_rt"] >= exploded[left_time] - tol]
    joined = exploded.join(r, cond, "left").select(*[exploded[c] for c in l_cols], r["_rt"], r["_rv"])
    best = joined.groupBy(*l_cols).agg(F.max_by("_rv", "_rt").alias(out_col))
    return best
