"""Boosted trees: scores against a plain walk, accuracy, quantiles and training on Spark."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext

from airshed.models import boosting, trees
from airshed.models.boosting import BINS, Boosting, Forest, bin_features, fit_block
from airshed.models.trees import CHAINED, Model, deal, fit_forests, longest_first, predictions

SMALL = Boosting(trees=60, rate=0.1, depth=4, rows=0.9, columns=0.8)


def sample(n: int = 1500):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 5))
    x[::40, 2] = np.nan
    return x, np.sin(2 * x[:, 0]) + x[:, 1] ** 2 + 0.2 * rng.normal(size=n)


def cuts_of(x: np.ndarray) -> list[np.ndarray]:
    return [np.unique(np.nanquantile(c, np.arange(1, BINS) / BINS)) for c in x.T]


def walk(forest: Forest, row: np.ndarray) -> float:
    total = forest.base
    for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += value[node - len(feature)]
    return total


def test_scores_equal_a_walk_down_the_trees():
    x, y = sample(400)
    cuts = cuts_of(x)
    forest = fit_block(bin_features(x, cuts), y, cuts, SMALL, np.arange(5), seed=1)
    assert forest.predict(x) == pytest.approx([walk(forest, row) for row in x])
    assert forest.predict(x[:0]).shape == (0,)


def test_nodes_with_the_same_threshold_are_compared_once(monkeypatch):
    x, y = sample(400)
    cuts = cuts_of(x)
    forest = fit_block(bin_features(x, cuts), y, cuts, SMALL, np.arange(5), seed=1)
    compared, packbits = [], np.packbits
    monkeypatch.setattr(np, "packbits", lambda bits, **how: compared.append(len(bits)) or packbits(bits, **how))
    scores = boosting.Scorer([forest, forest]).score(x)
    split = np.isfinite(forest.threshold)
    distinct = set(zip(forest.feature[split], forest.threshold[split]))
    assert sum(compared) == len(distinct) < split.sum()
    assert scores[:, 1] == pytest.approx([walk(forest, row) for row in x])


@pytest.mark.parametrize("depth", [1, 3, 9])
def test_trees_of_any_depth_are_scored(depth):
    x, y = sample(700)
    cuts = cuts_of(x)
    forest = fit_block(bin_features(x, cuts), y, cuts, replace(SMALL, trees=11, depth=depth), np.arange(5), seed=1)
    assert forest.predict(x) == pytest.approx([walk(forest, row) for row in x])


def test_mean_model_learns_and_leaves_out_a_feature():
    x, y = sample()
    cuts = cuts_of(x)
    binned, train = bin_features(x, cuts), np.arange(len(y)) < 1200
    full = fit_block(binned[train], y[train], cuts, SMALL, np.arange(5), seed=1).predict(x)[~train]
    less = fit_block(binned[train], y[train], cuts, SMALL, np.array([0, 2, 3, 4]), seed=1)
    error = lambda guess: ((guess - y[~train]) ** 2).mean() / y[~train].var()
    assert error(full) < 0.15 < 0.4 < error(less.predict(x)[~train])
    assert 1 not in less.feature[np.isfinite(less.threshold)]


@pytest.mark.parametrize("alpha", [0.05, 0.5, 0.95])
def test_quantile_models_put_their_share_below(alpha):
    x, y = sample()
    cuts = cuts_of(x)
    s = Boosting(trees=60, rate=0.1, depth=4, least=20, quantile=alpha)
    forest = fit_block(bin_features(x, cuts), y, cuts, s, np.arange(5), seed=1)
    assert (y < forest.predict(x)).mean() == pytest.approx(alpha, abs=0.01)


@pytest.mark.parametrize("block_rows", [50_000, 500])
def test_training_on_spark(spark, monkeypatch, block_rows):
    monkeypatch.setattr(trees, "BLOCK_ROWS", block_rows)
    x, y = sample()
    rows = spark.createDataFrame(
        [(f"s{i % 7}", i, [None if np.isnan(v) else float(v) for v in r], float(t), None if i % 3 else float(-t), None)
         for i, (r, t) in enumerate(zip(x, y))],
        "station_id string, date int, features array<double>, up double, down double, never double")
    models = {"up": Model("up", SMALL), "down": Model("down", SMALL), "never": Model("never", SMALL)}
    fitted = fit_forests(rows, "features", models)
    assert set(fitted) == {"up", "down"}
    assert len(fitted["up"].feature) == SMALL.trees * (1 if block_rows > 1500 else 3)
    got = {r.date: r.p for r in rows.select("date", predictions(rows, "features", [fitted["up"], fitted["down"]]).alias("p")).collect()}
    scores = np.array([got[i] for i in range(len(y))])
    assert ((scores[:, 0] - y) ** 2).mean() < 0.2 * y.var()
    assert ((scores[:, 1] + y) ** 2).mean() < 0.4 * y.var()
    again = fit_forests(rows.repartition(5), "features", {"up": models["up"]})
    assert (again["up"].value == fitted["up"].value).all()


def test_every_row_is_trained_on_beyond_the_largest_number_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(trees, "BLOCK_ROWS", 100)
    monkeypatch.setattr(trees, "MAX_BLOCKS", 1)
    rows = spark.createDataFrame([("s", i, [float(i)], float(i * i)) for i in range(500)],
                                 "station_id string, date int, features array<double>, y double")
    fitted = fit_forests(rows, "features", {"y": Model("y", SMALL)})["y"]
    assert fitted.base == pytest.approx(sum(i * i for i in range(500)) / 500)


def test_settings_of_the_pm_models():
    assert CHAINED["pm2_5"] == replace(CHAINED["pm2_5"], trees=600, rate=0.03, depth=5, rows=0.8, columns=0.8)
    assert CHAINED["pm10"].trees == 500 and CHAINED["default"].trees == 200


@pytest.mark.parametrize("rows", [500, 20_000])
@pytest.mark.parametrize("columns", [[0, 2, 3], [1, 2, 3, 4], [4]])
def test_column_pairs_give_the_histogram_of_each_column(rows, columns):
    rng = np.random.default_rng(6)
    binned, node = rng.integers(0, BINS, (5, rows)).astype(np.uint8), rng.integers(0, 4, rows)
    weights = rng.integers(0, 9, rows).astype(float)
    expected = np.zeros((4, len(columns), BINS))
    for i, column in enumerate(columns):
        np.add.at(expected, (node, i, binned[column]), weights)
    found = boosting._histograms(boosting._paired(binned, np.array(columns)), len(columns), node, weights, 4)
    assert np.array_equal(found, expected)


def test_each_model_and_block_has_its_own_task(spark):
    rows = spark.range(400).selectExpr("cast(id as string) as station_id", "date'2024-01-01' as date", "cast(id as string) as bins",
                                       "id as a", "if(id % 2 = 0, id, null) as b", "double('nan') as c")
    labels = ["a", "b", "c"] * 3
    dealt = deal(rows, labels, 2).selectExpr("part", "spark_partition_id() as task", "bins", "label").collect()
    assert all(r.part == r.task and r.label == float(r.bins) for r in dealt)
    assert {r.part // 2 for r in dealt} == {i for i, label in enumerate(labels) if label != "c"}
    assert len(dealt) == 3 * (400 + 200)


def test_long_models_start_first():
    models = {"short": Model("y", SMALL), "deep": Model("y", replace(SMALL, depth=6)), "long": Model("y", replace(SMALL, trees=600))}
    assert longest_first(models) == ["long", "deep", "short"]


def test_models_are_fitted_once(spark, tmp_path):
    log = str(tmp_path / "fits")

    class Noted(Boosting):
        """Notes each time that a task asks for the number of trees, which it does once per fit."""

        def __getattribute__(self, name):
            if name == "trees" and TaskContext.get():
                with open(log, "a") as out:
                    out.write("fit\n")
            return super().__getattribute__(name)

    rows = spark.range(300).selectExpr("cast(id as string) as station_id", "date'2024-01-01' as date",
                                       "array(double(id), double(id % 7)) as x", "double(id) as y")
    found = fit_forests(rows, "x", {m: Model("y", Noted(trees=3, rate=0.1, depth=2)) for m in "abc"})
    assert sorted(found) == ["a", "b", "c"]
    assert open(log).read().count("fit") == 3
