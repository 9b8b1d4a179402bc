"""Mixing of sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.text import stored, words

FAN_IN = 64
_ITEM = "struct<doc_id:bigint,mass:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, weigh ``weights`` in turn and divide ``share`` times all words.
    A target stops at ``most`` times its source's size, and the excess goes to
    the others by weight until none is above.  Filling the sources in the order
    in which they would run full finds that level in one pass.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, map(float, weights))),
                   F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))))
    full = (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
            .withColumn("level", F.col("cap") / F.col("weight")))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Were this source and all after it not full, each would get this much a unit of weight.
    per_unit = ((share * F.sum("source_size").over(everything) - F.sum("cap").over(everything)
                 + F.sum("cap").over(rest)) / F.sum("weight").over(rest))
    level = full.withColumn("per_unit", per_unit)
    final = F.min(F.when(F.col("level") > F.col("per_unit"), F.struct("level", "per_unit"))).over(everything)
    return level.withColumn("final", final["per_unit"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap")).alias("target"))


def _settle(items: Column, seed: Column) -> Column:
    """Round the fractions of a list of documents until one at most is left.

    Two fractional documents trade expected words, keeping their sum, until one
    of them is taken or left out; the other goes on.  Which of the two ends is
    reached is drawn so that every document keeps its chance on average.
    """
    def trade(state: Column, item: Column) -> Column:
        a, b = state.open, item
        ratio = b.mass / a.mass
        up = F.least(F.lit(1.0), a.p + b.p * ratio)
        down = F.greatest(F.lit(0.0), a.p - (1 - b.p) * ratio)
        draw = F.pmod(F.xxhash64(a.doc_id, b.doc_id, seed), F.lit(1 << 40)) / float(1 << 40)
        p = F.when(draw * (up - down) < a.p - down, up).otherwise(down)
        q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), b.p + (a.p - p) / ratio))
        first = F.struct(a.doc_id.alias("doc_id"), a.mass.alias("mass"), p.alias("p")).cast(_ITEM)
        second = F.struct(b.doc_id.alias("doc_id"), b.mass.alias("mass"), q.alias("p")).cast(_ITEM)
        # The one nearer to 0 or 1 is settled; the arithmetic leaves it within rounding of it.
        edge = lambda x: F.least(x, 1 - x)
        done = edge(p) <= edge(q)
        settled = F.when(done, first).otherwise(second)
        return F.struct(F.when(done, second).otherwise(first).alias("open"),
                        F.concat(state.settled, F.array(settled)).alias("settled"))

    start = F.struct(F.get(items, F.lit(0)).alias("open"), F.array().cast(f"array<{_ITEM}>").alias("settled"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, trade)


def round_copies(items: DataFrame, seed: int = 0) -> DataFrame:
    """Round fractional copies within each source, keeping its expected words.

    ``items`` has ``source``, ``doc_id``, ``mass`` (words, above 0) and ``p``
    between 0 and 1.  Returns ``source``, ``doc_id``, ``mass`` and ``p``, now 0
    or 1 for all but one document per source at most, which keeps the fraction
    that is left over.  A reduction tree: about ``FAN_IN`` documents meet in a
    group, and what each group leaves open moves up to the next level.
    """
    open_items = stored(items.select("source", "doc_id", "mass", "p"), "open")
    n = open_items.groupBy("source").count()
    largest = n.agg(F.max("count")).first()[0] or 0
    settled, level = [], 0
    while True:
        level += 1
        width = FAN_IN ** level
        groups = F.floor((F.col("count") + width - 1) / width)
        keyed = (open_items.join(n, open_items.source.eqNullSafe(n.source)).drop(n.source)
                 .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), groups)))
        gathered = keyed.groupBy("source", "part").agg(
            F.sort_array(F.collect_list(F.struct("doc_id", "mass", "p"))).alias("items"))
        result = stored(gathered.select("source", _settle(F.col("items"), F.lit(seed + level)).alias("s")), "settled")
        settled.append(result.select("source", F.explode("s.settled").alias("i")).select(
            "source", "i.doc_id", "i.mass", F.round("i.p").alias("p")))
        open_items = result.select("source", "s.open.*")
        if width >= largest:
            break
    for part in settled:
        open_items = open_items.unionByName(part)
    return open_items


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of every document a mix of sources takes.

    Reads ``doc_id``, ``text`` and ``source``; returns ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (the source's) and ``taken``, the words taken with
    repeats counted.  Every document starts with the same number of copies,
    target over source size; its whole part is certain and the fraction is
    rounded with ``round_copies``.  The one document per source that keeps a
    fraction gives that share of its words, so a source meets its target to
    within a word.

    A null or blank text has size 0 and gives nothing.  Rows with one doc_id
    are taken alike.  The draws hang on doc_id and ``seed`` alone, so reruns agree.
    """
    sized = stored(documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, list(weights), share, most).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "targets")
    shares = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    fraction = F.col("copies") - F.floor("copies")
    items = (shares.where("size > 0").where(fraction > 0)
             .groupBy("source", "doc_id").agg(F.sum("size").alias("mass"), F.first(fraction).alias("p")))
    rounded = round_copies(items, seed).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), "p")
    joined = shares.join(rounded, (shares.doc_id == rounded.d) & shares.source.eqNullSafe(rounded.s), "left")
    taken = F.floor("copies") * F.col("size") + F.round(F.coalesce("p", F.lit(0.0)) * F.col("size"))
    return joined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
