"""Quality rules: base counts of each text and an n-gram likelihood ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import words

BUCKETS = 1 << 14
MIN_RATIO = -0.1
WINDOW = 5
_PLACE = 1 << 24


def _ngrams(hashes: Column) -> Column:
    """Buckets of the words and word pairs of a text, given its word hashes."""
    pairs = F.transform(hashes, lambda x, i: F.pmod(F.xxhash64(x, F.get(hashes, i + 1)), F.lit(BUCKETS)))
    return F.concat(F.transform(hashes, lambda x: F.pmod(x, F.lit(BUCKETS))), pairs)


def _word_hashes(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _bucket_counts(documents: DataFrame, name: str) -> DataFrame:
    hashes = documents.select(_word_hashes(F.col("text")).alias("h"))
    return hashes.select(F.explode(_ngrams(F.col("h"))).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias(name))


def ngram_ratios(documents: DataFrame, trusted: DataFrame) -> Column:
    """The log-ratio of each n-gram bucket, trusted against raw text, as a constant array.

    Both multinomials are smoothed by one count per bucket, so an empty corpus
    or an unseen bucket gives a finite ratio.  The table has ``BUCKETS`` rows
    whatever the corpus holds, so it passes through the driver as one string.
    """
    both = (documents.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
            .join(_bucket_counts(trusted, "good"), "bucket", "left")
            .join(_bucket_counts(documents, "raw"), "bucket", "left").na.fill(0))
    row = both.agg(F.sort_array(F.collect_list(F.struct("bucket", "good", "raw"))).alias("r"),
                   F.log((F.sum("raw") + BUCKETS) / (F.sum("good") + BUCKETS)).alias("base"))
    ratio = lambda x: F.round(F.log((x.good + 1) / (x.raw + 1)) + F.col("base"), 5).cast("string")
    table = row.select(F.array_join(F.transform("r", ratio), ",")).first()[0]
    return F.split(F.lit(table), ",").cast("array<double>")


def _windows(hashes: Column) -> Column:
    """Hashes of the text's five-word windows, in order."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))


def _packed(windows: Column) -> Column:
    """Each window as one number, its hash above its place; once sorted, equal windows are neighbours."""
    return F.sort_array(F.transform(
        windows, lambda h, i: F.shiftleft(F.shiftright(h, 24), 24).bitwiseOR(i.cast("long"))))


def _repeated_places(packed: Column, windows: Column) -> Column:
    """Places of the windows that occur twice or more, in order.

    The full hashes are compared again, so the bits lost to the place cost nothing.
    """
    place = lambda p: p.bitwiseAND(F.lit(_PLACE - 1)).cast("int")
    same = lambda p, q: F.coalesce(F.get(windows, place(p)) == F.get(windows, place(q)), F.lit(False))
    twice = F.filter(packed, lambda p, i: same(p, F.get(packed, i + 1)) | same(p, F.get(packed, i - 1)))
    return F.sort_array(F.transform(twice, place))


def quality_rules(documents: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Base counts and a keep-or-drop verdict for every document.

    ``documents`` has ``doc_id`` and ``text``, ``trusted`` has the ``text`` of
    documents known to be good.  Words and word pairs are hashed into buckets;
    a text's ``ratio`` is the mean over them of the log-probability under the
    trusted multinomial less that under the raw corpus.  It is kept when the
    base rules pass and the ratio reaches ``min_ratio``.

    A null or blank text has no words: all counts are 0, the ratio is 0 and
    the base rules fail it.  Repeated rows each get a row of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ratios = ngram_ratios(documents, trusted)
    counted = documents.select(
        "doc_id", words(text).alias("w"), F.transform(words(F.lower(text)), lambda x: F.xxhash64(x)).alias("lower"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
    hashed = counted.select(
        "doc_id", "n_symbols", "lower", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("w", lambda x: F.xxhash64(x)).alias("h"))
    windowed = hashed.select("*", _windows(F.col("h")).alias("windows")).drop("h")
    packed = windowed.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                                         _packed(F.col("windows"))).alias("packed"))
    placed = packed.select("*", _repeated_places(F.col("packed"), F.col("windows")).alias("places")).drop(
        "packed", "windows")
    repeat = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, p: F.struct((s.n + F.least(F.lit(WINDOW), p - s.last)).alias("n"), p.alias("last")),
        lambda s: s.n.cast("long"))
    total = F.aggregate(_ngrams(F.col("lower")), F.lit(0.0), lambda s, b: s + F.get(ratios, b.cast("int")))
    scored = placed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(repeat, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(0.0).alias("ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
