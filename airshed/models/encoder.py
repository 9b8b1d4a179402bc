"""Distributed fitting and scoring of the recurrent window encoder.

Fitting uses iterative parameter mixing (McDonald, Hall and Mann, 2010): every
epoch the current weights are broadcast, each partition runs one pass of
minibatch Adam over its own windows in ``mapInArrow``, a bounded group at a time, and the new weights
are averaged by row count.  Partitions are few and grow with the input, so the driver holds at most
``MAX_PARTS`` times the 31,880 parameters.  Validation loss on the
calibration windows is another aggregate; training stops after ``patience``
epochs without improvement and restores the best weights.

Scoring broadcasts the weights and encodes whole Arrow batches.  Monte Carlo
dropout masks are seeded from each row's key and draw number, so retries and
repartitioning give the same draws.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.models import lstm
from airshed.schemas import EMBEDDING_SIZE, TARGETS
from airshed.session import materialize, spread


@dataclass
class EncoderConfig:
    epochs: int = 50
    patience: int = 5
    batch: int = 32
    learning_rate: float = 1e-3
    seed: int = 42


@dataclass
class EncoderFit:
    weights: np.ndarray
    history: list[tuple[int, float, float | None]] = field(default_factory=list)


# Missing scaled cells of training windows are set to the middle of the
# scaled range; forecast windows are filled upstream and stay strict.
IMPUTE_SCALED = 0.5


def complete_windows(df: DataFrame, impute: float | None = None) -> DataFrame:
    """Windows of 14 rows; with ``impute`` unknown cells take that value,
    otherwise windows with an unknown cell are left out (they get no embedding)."""
    full = df.where(F.size("window") == lstm_steps())
    if impute is not None:
        return full.withColumn("window", F.transform("window", lambda r: F.transform(
            r, lambda v: F.coalesce(F.nanvl(v, F.lit(impute)), F.lit(impute)))))
    no_null = F.forall("window", lambda r: F.forall(r, lambda v: v.isNotNull() & ~F.isnan(v)))
    return full.where(no_null)


def lstm_steps() -> int:
    return 14


def _cells(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """All numbers of a column of nested arrays, in order; an unknown one is NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    while pa.types.is_list(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).astype(np.float32, copy=False)


def _windows(data) -> np.ndarray:
    return _cells(data["window"]).reshape(data.num_rows, -1, lstm.INPUTS)


# Windows trained on at a time within a partition.
GROUP = 1 << 14
# A partition has at least so many windows, so that each pass takes enough steps; more
# windows make more partitions, up to a number whose weights are still cheap to average.
PART_ROWS = 1 << 13
MAX_PARTS = 48


def part_count(rows: int, cores: int) -> int:
    """Partitions for training on ``rows`` windows.

    All take equally long, so beyond one for each core they are a multiple of the cores: a few more would double an epoch's time.
    """
    parts = max(1, min(MAX_PARTS, rows // PART_ROWS))
    return parts - parts % cores if parts > cores else parts


def _groups(batches):
    """The batches of a partition, joined up to about ``GROUP`` rows."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= GROUP:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _train_partitions(weights_bc, seed: int, batch: int, lr: float):
    """One pass over a partition; yields its weights times its rows, then its loss and rows."""
    def run(batches):
        weights, loss, rows = weights_bc.value, 0.0, 0
        for group in _groups(batches):
            part_seed = seed + zlib.crc32(str(group["_key"][0]).encode("utf-8"))
            weights, lost, n = lstm.train_pass(weights, _windows(group), _cells(group["label"]).reshape(group.num_rows, -1),
                                               part_seed, batch=batch, lr=lr)
            loss, rows = loss + lost, rows + n
        if rows:
            yield pa.RecordBatch.from_pydict({"v": [np.append(weights.astype(float) * rows, [loss, rows])]})
    return run


def _eval_loss(weights_bc):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                y = _cells(batch["label"]).reshape(batch.num_rows, -1)
                err = lstm.encode(weights_bc.value, _windows(batch))[1] - y
                yield pa.RecordBatch.from_pydict({"sse": [float(np.nansum(err.astype(float) ** 2))],
                                                  "cells": [int((~np.isnan(y)).sum())]})
    return run


def fit_encoder(windows: DataFrame, config: EncoderConfig | None = None) -> EncoderFit:
    """Fit on 'train' windows outside the calibration tail; validate on the tail."""
    config = config or EncoderConfig()
    spark = windows.sparkSession
    usable = complete_windows(windows, impute=IMPUTE_SCALED).select(
        "window", "label", "calib", "split",
        F.concat_ws("|", "station_id", F.col("date").cast("string")).alias("_key"))
    known = materialize(usable.where("split = 'train' or calib"))
    fit_rows = known.where((F.col("split") == "train") & ~F.col("calib")).select("window", "label", "_key")
    parts = part_count(fit_rows.count(), spark.sparkContext.defaultParallelism)
    fit_rows = materialize(fit_rows.repartition(parts, "_key").sortWithinPartitions("_key"))
    val_rows = materialize(known.where("calib").select("window", "label").repartition(parts))
    weights = lstm.init_weights(config.seed)
    best, best_loss, waited = weights, None, 0
    history = []
    for epoch in range(1, config.epochs + 1):
        bc = spark.sparkContext.broadcast(weights)
        passed = fit_rows.mapInArrow(
            _train_partitions(bc, config.seed + epoch * 7919, config.batch, config.learning_rate), "v array<double>")
        # One row per partition, of which there are at most MAX_PARTS.
        found = [np.array(r.v) for r in passed.collect()]
        bc.destroy()
        if not found:
            break
        got = np.sum(found, axis=0)
        weights, (loss, n) = got[:-2] / got[-1], got[-2:]
        train_loss = float(loss / n)
        vbc = spark.sparkContext.broadcast(weights)
        v = val_rows.mapInArrow(_eval_loss(vbc), "sse double, cells long").agg(
            F.sum("sse").alias("sse"), F.sum("cells").alias("cells")).first()
        vbc.destroy()
        val_loss = float(v["sse"]) / v["cells"] if v and v["cells"] else None
        history.append((epoch, train_loss, val_loss))
        score = val_loss if val_loss is not None else train_loss
        if best_loss is None or score < best_loss:
            best, best_loss, waited = weights, score, 0
        else:
            waited += 1
            if waited >= config.patience:
                break
    fit_rows.unpersist()
    val_rows.unpersist()
    return EncoderFit(weights=best, history=history)


def _dropout(keys: np.ndarray, draws: np.ndarray, seed: int, steps: int) -> np.ndarray:
    """Masks between the recurrent layers, whose bits depend on the row's key, the draw and the seed alone.

    Sixteen random bits decide on each cell; four cells share a word of the SplitMix64 generator (Steele et al., 2014).
    """
    def mix(x):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    step = np.uint64(0x9E3779B97F4A7C15)
    start = mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed * int(step) % 2**64)) + draws.astype(np.uint64) * step)
    words = mix(start[:, None] + np.arange(1, steps * lstm.HIDDEN1 // 4 + 1, dtype=np.uint64) * step)
    keep = 1.0 - lstm.DROPOUT
    kept = words.view(np.uint16) < round(keep * 65536)
    return (kept * np.float32(1 / keep)).reshape(len(keys), steps, lstm.HIDDEN1)


# Rows that leave a task at a time when windows are drawn often.
DRAWN = 1 << 13


def _encode(weights_bc, names: list[str], with_output: bool, draws: int | None, seed: int):
    def column(values: np.ndarray) -> pa.Array:
        starts = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(starts, values.ravel())

    def run(batches):
        for batch in batches:
            step = max(1, DRAWN // draws) if draws else max(1, batch.num_rows)
            for part in (batch.slice(start, step) for start in range(0, batch.num_rows, step)):
                x, mask = _windows(part), None
                if draws:
                    part = part.drop_columns(["window"]).take(pa.array(np.repeat(np.arange(len(x)), draws)))
                    drawn = np.tile(np.arange(1, draws + 1, dtype=np.int32), len(x))
                    part, keys = part.append_column("draw", pa.array(drawn)), part["_key_hash"].to_numpy()
                    mask = lambda rows: _dropout(keys[rows], drawn[rows], seed, x.shape[1])
                emb, out = lstm.encode(weights_bc.value, x, mask, draws or 1)
                found = [part[n] for n in names] + [column(emb)] + ([column(out.astype(float))] if with_output else [])
                yield pa.RecordBatch.from_arrays(found, [*names, "embedding"] + ["scaled_output"] * with_output)
    return run


def embed(windows: DataFrame, weights: np.ndarray, with_output: bool = False,
          draws: int | None = None, seed: int = 42, impute: float | None = None) -> DataFrame:
    """Add ``embedding`` (32 floats, dropout off) to every complete window.

    With ``draws``, each window is repeated ``draws`` times (column ``draw``)
    with dropout on between the recurrent layers, masks seeded by the row key.
    """
    spark = windows.sparkSession
    rows = spread(complete_windows(windows, impute=impute))
    if draws:
        key_cols = [c for c in ("request_id", "station_id", "date") if c in rows.columns]
        rows = rows.withColumn("_key_hash", F.xxhash64(*key_cols))
    bc = spark.sparkContext.broadcast(weights)
    fields = [f for f in rows.schema.fields if f.name not in ("window", "_key_hash")]
    names = [f.name for f in fields] + ["draw"] * bool(draws)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", draw int" * bool(draws)
    ddl += ", embedding array<float>"
    if with_output:
        ddl += ", scaled_output array<double>"
    return rows.mapInArrow(_encode(bc, names, with_output, draws, seed), ddl)


def embedding_columns(df: DataFrame, col: str = "embedding") -> list:
    return [F.col(col)[i].cast("double").alias(f"emb_{i}") for i in range(EMBEDDING_SIZE)]


TARGET_ORDER = TARGETS
