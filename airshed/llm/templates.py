"""Removal of templated lines that recur across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from airshed.llm.text import stored, words

DEPTH = 3
# Lines of more words than this are passages, which recur from two documents on.
PASSAGE = 50
# Stands for every word with a digit, so no other word can be equal to it.
FIELD = "0"
_DIGIT = re.compile(rb"[0-9]")


def _tokens(line: Column) -> Column:
    """The words of a line; those with a digit are variable fields, written as ``FIELD``."""
    masked = F.regexp_replace(line, r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*", FIELD)
    return words(F.when(line.rlike("[0-9]"), masked).otherwise(line))


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for the shuffle."""
    squeeze = zstandard.ZstdCompressor(level=6).compress
    return pa.array([squeeze(t.as_py().encode()) if t.is_valid else None for t in texts], pa.binary())


def _lines(packed: pa.Array) -> Iterator[list[str] | None]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(p.as_py()).decode().split("\n") if p.is_valid else None for p in packed)


@F.arrow_udf(ArrayType(StringType()))
def _lines_at(packed: pa.Array, places: pa.Array) -> pa.Array:
    """The lines of packed texts at the given places; null beyond the end."""
    found = [[lines[i] if lines and i < len(lines) else None for i in at.as_py()] for lines, at in zip(_lines(packed), places)]
    return pa.array(found, pa.list_(pa.string()))


@F.arrow_udf(StringType())
def _without(packed: pa.Array, places: pa.Array) -> pa.Array:
    """Packed texts without the lines at the given places."""
    rest = []
    for lines, at in zip(_lines(packed), places):
        gone = set(at.as_py() or ())
        rest.append(None if lines is None else "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return pa.array(rest, pa.string())


def _parse(batches: Iterator[pa.RecordBatch], min_documents: int, min_constant: int) -> Iterator[pa.RecordBatch]:
    """Place, shape and leaf of the lines of each text."""
    digest, field = xxhash.xxh64_intdigest, FIELD.encode()
    for batch in batches:
        owner, place, shape, leaf, needed, first = [], [], [], [], [], []
        for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            seen = set()
            # bytes.split() cuts at the space and 0x09 to 0x0D only.
            for at, line in enumerate(text.split(b"\n") if text else ()):
                tokens = line.split()
                if not tokens:
                    continue
                exact = False
                if _DIGIT.search(line):
                    masked = [field if _DIGIT.search(t) else t for t in tokens]
                    fields = masked.count(field)
                    exact = len(tokens) - fields < max(min_constant, 2 * fields)
                    tokens = tokens if exact else masked
                key = digest(b" ".join(tokens))
                owner.append(row)
                place.append(at)
                shape.append(key)
                leaf.append(key if exact else digest(b" ".join(tokens[:DEPTH]), len(tokens)))
                needed.append(min(2, min_documents) if len(tokens) > PASSAGE else min_documents)
                first.append(key not in seen)
                seen.add(key)
        signed = lambda hashes: pa.array(np.array(hashes, np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(place, pa.int32()),
             signed(shape), signed(leaf), pa.array(needed, pa.int32()), pa.array(first, pa.bool_())],
            ["doc_id", "place", "shape", "leaf", "needed", "first"])


def parsed_lines(documents: DataFrame, min_documents: int, min_constant: int) -> DataFrame:
    """Place, shape and leaf of every line with a word.

    ``shape`` is a hash of the tokens.  The leaf of the parse tree is found by the
    number of tokens, then by the first ``DEPTH`` of them.  ``first`` is true for the
    first line of its shape in a text.  Tokens with a digit are variable fields; a
    line with fewer than ``min_constant`` other tokens, or less than twice as many
    as fields, keeps its digits and has a leaf of its own.  Each text without an id gets
    one from the top of the range, so that it counts as a document.  ``needed`` is the
    number of documents in which the line's template has to recur: ``min_documents``,
    or two for a line of more than ``PASSAGE`` words.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1) - F.monotonically_increasing_id())
    return documents.select(doc_id.alias("doc_id"), "text").mapInArrow(
        lambda batches: _parse(batches, min_documents, min_constant),
        "doc_id long, place int, shape long, leaf long, needed int, first boolean")


def line_templates(documents: DataFrame, lines: DataFrame, min_constant: int) -> DataFrame:
    """Templates that lines of several documents may share.

    ``lines`` are the parsed lines of ``documents``.  Returns ``shape`` and
    ``template`` and ``needed``, without templates that have fewer lines than the
    documents they need.  Within a leaf, a token is constant when lines of at least
    ``needed`` documents have it in that place; the others, and all tokens
    with a digit, are the template's variable fields.  A template with variable fields needs at least
    ``min_constant`` constant tokens, and twice as many of them as variable ones;
    else each of its lines stands for itself.
    """
    shapes = stored(lines.where("first").groupBy("leaf", "needed", "shape").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place")), "shapes")
    leaves = shapes.groupBy("leaf", "needed").agg(F.sum("n").alias("lines"), F.count("*").alias("kinds"))
    live = shapes.join(leaves.where("lines >= needed").drop("needed"), "leaf")

    # Only leaves with several kinds of line need their tokens, read from each kind's first document.
    wanted = live.where("kinds > 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "leaf", "shape")).alias("kinds"))
    read = documents.select("doc_id", _packed("text").alias("text")).join(wanted, "doc_id").select(
        F.explode(F.arrays_zip("kinds", _lines_at("text", F.col("kinds.place")).alias("line"))).alias("k"))
    varied = stored(read.select("k.kinds.leaf", "k.kinds.shape", _tokens(F.col("k.line")).alias("tokens"))
                    .dropDuplicates(["leaf", "shape"]).where(F.size("tokens") > min_constant), "varied")

    # The documents of each kind, up to the number that decides.
    rank = F.dense_rank().over(Window.partitionBy("leaf", "shape").orderBy("doc_id"))
    holders = (lines.where("first").join(varied.select("leaf", "shape"), ["leaf", "shape"])
               .select("leaf", "needed", "shape", "doc_id", rank.alias("rank")).where("rank <= needed").drop("rank"))
    fields = (varied.select("leaf", "shape", F.size("tokens").alias("size"),
                            F.posexplode("tokens").alias("at", "token"))
              .where(F.col("token") != FIELD).withColumn("token", F.xxhash64("token")))
    common = (fields.join(holders, ["leaf", "shape"]).groupBy("leaf", "needed", "at", "token")
              .agg(F.count_distinct("doc_id").alias("seen")).where("seen >= needed").drop("seen", "needed"))
    constant = (fields.join(common, ["leaf", "at", "token"]).groupBy("leaf", "shape", "size")
                .agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("constant")))
    size, fixed = F.col("size"), F.size("constant")
    general = constant.where((fixed < size) & (fixed >= min_constant) & (fixed >= 2 * (size - fixed))).select(
        "leaf", "shape", F.xxhash64("leaf", "constant").alias("general"))
    named = live.join(general, ["leaf", "shape"], "left").select(
        "shape", "needed", "n", F.coalesce("general", "shape").alias("template"))
    enough = named.groupBy("template", "needed").agg(F.sum("n").alias("lines")).where("lines >= needed")
    return named.join(enough.select("template"), "template").select("shape", "template", "needed")


def drop_recurring_lines(documents: DataFrame, min_documents: int = 3, min_constant: int = 8) -> DataFrame:
    """Drop lines whose template recurs across documents, but for its first line.

    A template recurs when ``min_documents`` documents have it; for lines of more than
    ``PASSAGE`` words, two are enough.
    Returns the columns of ``documents`` with the lines gone from ``text``, and
    ``n_dropped``, which replaces a column of that name.  The first line is that of the smallest doc_id, so one
    copy of every passage stays.  Every document stays, if need be with an
    empty text; null texts stay null, and blank lines are never dropped.
    Repeated rows of one document are changed alike and count as one document; those
    without an id count each for itself and keep their lines.
    """
    lines = stored(parsed_lines(documents, min_documents, min_constant), "lines")
    found = stored(lines.drop("needed").join(line_templates(documents, lines, min_constant), "shape")
                   .select("doc_id", "place", "template", "needed"), "recurring")
    first = found.groupBy("template", "needed").agg(
        F.min(F.struct("doc_id", "place")).alias("keep"), F.count_distinct("doc_id").alias("documents")).where(
        "documents >= needed").select("template", "keep")
    dropped = (found.join(first, "template").where(F.struct("doc_id", "place") != F.col("keep"))
               .groupBy("doc_id").agg(F.collect_set("place").alias("_gone")))
    return (documents.withColumn("text", _packed("text")).join(dropped, "doc_id", "left")
            .withColumn("text", _without("text", "_gone"))
            .withColumn("n_dropped", F.greatest(F.size("_gone"), F.lit(0)).cast("long"))
            .select(*[c for c in documents.columns if c != "n_dropped"], "n_dropped"))
