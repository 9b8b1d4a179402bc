"""Percentiles of large pooled groups, exactly and approximately.

Spark's exact ``percentile`` keeps a whole group's values in one task's
memory.  That suits small groups (the draws of one station-day), but the
calibration set of a conformal width pools every station.  ``exact_percentile``
instead brackets each wanted rank with an approximate sketch, counts what lies
below the bracket, and sorts only the few distinct values inside it, so no
task ever holds more than the bracket (plus one row per distinct tied value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import materialize

SKETCH_ACCURACY = 10000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def approx_percentiles(df: DataFrame, keys, value: str, probs: dict[str, float],
                       accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate percentiles per group: each result is a value of the group whose
    rank is within n / ``accuracy`` of the wanted one.  ``n`` counts non-null values."""
    keys = _keys(keys)
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [float(probs[n]) for n in names], accuracy).alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_percentile(df: DataFrame, keys, value: str, p: float, name: str = "value",
                     accuracy: int = SKETCH_ACCURACY, rank=None) -> DataFrame:
    """Exact percentile ``p`` per group, linearly interpolated at 0-based rank p(n-1).

    ``rank`` optionally maps the group's count column to another 0-based
    (possibly fractional) rank; a NULL rank gives a NULL result.  ``p`` then
    only steers the sketch that brackets the rank.  Returns ``keys``, ``n``
    (non-null values) and ``name``; groups without a value give no row.
    """
    keys = _keys(keys)
    vals = materialize(df.where(F.col(value).isNotNull())
                       .select(*keys, F.col(value).cast("double").alias("_v")))
    rank = rank or (lambda n: F.lit(p) * (n - 1))
    # The sketch's rank error is at most n / accuracy, so a bracket of a few ranks around
    # the wanted one is enough.  One sketch gives brackets of several widths, and
    # each group takes the narrowest that spans a few of its own ranks.
    margins = [4.0 / accuracy]
    while margins[-1] * 16 < 1.0:
        margins.append(margins[-1] * 16)
    ends = [max(0.0, p - m) for m in margins] + [min(1.0, p + m) for m in margins]
    sketches = materialize(vals.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", ends, accuracy).alias("_ends")))
    width = sum(F.when(F.lit(3.0) / F.col("n") > m, 1).otherwise(0) for m in margins)
    for wider in range(len(margins) + 1):
        at_width = width + wider
        h = rank(F.col("n")).cast("double")
        sketch = sketches.select(
            *keys, "n", F.floor(h).cast("long").alias("_r0"), (h - F.floor(h)).alias("_frac"),
            F.when(at_width < len(margins), F.get("_ends", at_width)).otherwise(F.col("_min")).alias("_lo"),
            F.when(at_width < len(margins), F.get("_ends", at_width + len(margins))).otherwise(
                F.col("_max")).alias("_hi"))
        tagged = vals.join(sketch, keys)
        below = tagged.groupBy(*keys).agg(F.sum(F.when(F.col("_v") < F.col("_lo"), 1).otherwise(0))
                                          .cast("long").alias("_below"))
        inside = (tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                  .groupBy(*keys, "_v").agg(F.count("*").alias("_c")))
        w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = (inside.withColumn("_cum", F.sum("_c").over(w))
                  .join(below, keys)
                  .withColumns({"_first": F.col("_below") + F.col("_cum") - F.col("_c"),
                                "_last": F.col("_below") + F.col("_cum") - 1}))
        ranked = ranked.join(sketch.select(*keys, "_r0"), keys)
        r1 = F.least(F.col("_r0") + 1, F.col("n") - 1)

        def at(r):
            return F.min(F.when((F.col("_first") <= r) & (F.col("_last") >= r), F.col("_v")))

        found = ranked.join(sketch.select(*keys, "n"), keys).groupBy(*keys).agg(
            at(F.col("_r0")).alias("_x0"), at(r1).alias("_x1"))
        picked = sketch.join(found, keys, "left")
        unresolved = picked.where(F.col("_r0").isNotNull() & (F.col("_x0").isNull() | F.col("_x1").isNull()))
        if unresolved.limit(1).count() == 0:
            break
    result = F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("_frac")
    return picked.select(*keys, "n", result.alias(name))
