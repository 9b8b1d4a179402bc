"""Properties of the recurrent encoder's arithmetic, and dropout draws on Spark."""

from __future__ import annotations

import numpy as np

from airshed.models import lstm
from airshed.models.encoder import _dropout, embed, part_count


def test_weight_count():
    assert lstm.N_WEIGHTS == 31880


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    w = lstm.init_weights(1)
    x = rng.normal(size=(3, 5, lstm.INPUTS))
    y = rng.normal(size=(3, lstm.OUTPUTS))
    y[0, 2] = np.nan  # unknown label cells are skipped
    m1, m2 = lstm.dropout_masks(rng, 3, 5)
    _, grad = lstm.loss_and_grad(w, x, y, m1, m2)
    for i in rng.choice(w.size, 30, replace=False):
        e = np.zeros_like(w)
        e[i] = 1e-6
        lp, _ = lstm.loss_and_grad(w + e, x, y, m1, m2)
        lm, _ = lstm.loss_and_grad(w - e, x, y, m1, m2)
        num = (lp - lm) / 2e-6
        assert abs(num - grad[i]) <= 1e-4 * max(1e-6, abs(num) + abs(grad[i])) + 1e-9


def test_training_lowers_the_loss():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(256, 14, lstm.INPUTS))
    y = np.repeat(x[:, -1, :1], lstm.OUTPUTS, axis=1) * 0.5  # a signal in the last row of each window
    w = lstm.init_weights(2)
    before, _ = lstm.loss_and_grad(w, x, y)
    for epoch in range(5):
        w, _, _ = lstm.train_pass(w, x, y, seed=epoch)
    after, _ = lstm.loss_and_grad(w, x, y)
    assert after < before * 0.5


def test_dropout_off_is_deterministic():
    x = np.random.default_rng(2).uniform(size=(4, 14, lstm.INPUTS))
    w = lstm.init_weights(3)
    a, _, _ = lstm.forward(w, x)
    b, _, _ = lstm.forward(w, x)
    assert np.array_equal(a, b) and a.shape == (4, lstm.HIDDEN2)


def test_many_windows_are_encoded_a_few_at_a_time(monkeypatch):
    x = np.random.default_rng(2).uniform(size=(2 * lstm.SLICE + 5, 14, lstm.INPUTS))
    whole, sizes, forward = lstm.forward(lstm.init_weights(3), x)[:2], [], lstm.forward
    monkeypatch.setattr(lstm, "forward", lambda w, part, *masks: sizes.append(len(part)) or forward(w, part, *masks))
    found = lstm.encode(lstm.init_weights(3), x)
    assert sizes == [lstm.SLICE, lstm.SLICE, 5]
    assert all(np.allclose(a, b, atol=1e-5) for a, b in zip(whole, found))


def test_dropout_masks_depend_on_row_and_draw_alone():
    keys, draws = np.repeat(np.arange(-50, 50), 4), np.tile(np.arange(1, 5), 100)
    masks = _dropout(keys, draws, 42, 14)
    assert np.array_equal(masks[7:9], _dropout(keys[7:9], draws[7:9], 42, 14))
    assert len(np.unique(masks.reshape(400, -1), axis=0)) == 400
    assert abs((masks > 0).mean() - 0.8) < 0.005 and abs(masks.mean() - 1) < 0.01


def test_draws_of_a_window_share_its_first_layer(monkeypatch):
    x, draws = np.random.default_rng(6).uniform(size=(2 * lstm.SLICE // 50 + 3, 14, lstm.INPUTS)), 50
    masks = _dropout(np.repeat(np.arange(len(x)), draws), np.tile(np.arange(draws), len(x)), 42, 14)
    expected = lstm.encode(lstm.init_weights(3), np.repeat(x, draws, axis=0), lambda rows: masks[rows])
    seen, layer = [], lstm._lstm_forward
    monkeypatch.setattr(lstm, "_lstm_forward", lambda x, W, b, hidden, room: seen.append((hidden, x.shape[2])) or layer(x, W, b, hidden, room))
    found = lstm.encode(lstm.init_weights(3), x, lambda rows: masks[rows], draws)
    assert all(np.allclose(a, b, atol=1e-6) for a, b in zip(expected, found))
    assert sum(n for hidden, n in seen if hidden == lstm.HIDDEN1) == len(x)
    assert sum(n for hidden, n in seen if hidden == lstm.HIDDEN2) == len(x) * draws


def test_every_window_is_drawn_on_spark(spark):
    rows = spark.range(7).selectExpr("id as request_id", "date'2024-01-01' as date", "id * 2 as kept",
                                     "transform(sequence(1, 14), t -> transform(sequence(1, 10), i -> (id + t * i) / 200)) as window")
    found = embed(rows, lstm.init_weights(3), draws=4).collect()
    assert sorted((r.request_id, r.draw, r.kept) for r in found) == [(i, d, 2 * i) for i in range(7) for d in range(1, 5)]
    assert len({tuple(r.embedding) for r in found}) == 28
    again = embed(rows.repartition(3).where("request_id > 2"), lstm.init_weights(3), draws=4).collect()
    drawn = {(r.request_id, r.draw): r.embedding for r in found}
    assert all(np.allclose(r.embedding, drawn[r.request_id, r.draw], atol=1e-6) for r in again)


def test_training_steps_reuse_their_memory():
    rng = np.random.default_rng(4)
    x, y = rng.uniform(size=(2, 8, 14, lstm.INPUTS)), rng.uniform(size=(2, 8, lstm.OUTPUTS))
    w, room = lstm.init_weights(5), lstm.Room()
    lstm.loss_and_grad(w, x[0], y[0], room=room)
    held = {key: id(array) for key, array in room.arrays.items()}
    loss, grad = lstm.loss_and_grad(w, x[1], y[1], room=room)
    assert held and held == {key: id(array) for key, array in room.arrays.items()}
    # What the first step left behind does not show in the second one.
    alone, expected = lstm.loss_and_grad(w, x[1], y[1])
    assert loss == alone and np.array_equal(grad, expected)


def test_partitions_keep_all_cores_busy():
    # Nine partitions on eight cores would leave seven cores idle for half of the time.
    assert part_count(76_675, 8) == 8
    assert part_count(76_675, 12) == 9
    assert part_count(100, 8) == 1
    assert part_count(10_000_000, 8) == 48
