"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Small enough to train on one machine in seconds: each direction has a few hidden
units, characters come as classes, and all windows have the same length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 12


class Tagger(NamedTuple):
    """Weights: per direction the input rows, recurrent matrix and bias; then the output layer and the transitions."""

    inputs: tuple
    recurrent: tuple
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gates(z: np.ndarray) -> tuple:
    h = z.shape[1] // 4
    s = _sigmoid(z[:, : 3 * h])
    return s[:, :h], s[:, h: 2 * h], s[:, 2 * h:], np.tanh(z[:, 3 * h:])


def _forward(model: Tagger, x: np.ndarray, trace: bool = False) -> tuple:
    """Hidden states of both directions for windows ``x`` (steps, windows), and what training needs of them."""
    steps, n = x.shape
    hidden = np.zeros((steps, n, 2 * HIDDEN), dtype=np.float32)
    traces = []
    for way in (0, 1):
        h = c = np.zeros((n, HIDDEN), dtype=np.float32)
        own = []
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            gates = _gates(model.inputs[way][x[t]] + h @ model.recurrent[way])
            before = (h, c)
            c = gates[0] * c + gates[1] * gates[3]
            h = gates[2] * np.tanh(c)
            hidden[t, :, way * HIDDEN: (way + 1) * HIDDEN] = h
            if trace:
                own.append((t, gates, before, c))
        traces.append(own)
    return hidden, traces


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood by the scores and by the transitions."""
    steps, n, k = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        behind[-t - 1] = _log_sum(moves + (scores[-t] + behind[-t])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + behind - total[None, :, None])
    by_move = np.zeros_like(moves)
    for t in range(1, steps):
        pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
        by_move += np.exp(pair).sum(axis=0)
        np.subtract.at(by_move, (tags[t - 1], tags[t]), 1)
    by_score[np.arange(steps)[:, None], np.arange(n), tags] -= 1
    return by_score / n, by_move / n


def train(x: np.ndarray, tags: np.ndarray, n_classes: int, n_tags: int, steps: int = 300, batch: int = 48, seed: int = 7) -> Tagger:
    """Fit a tagger to windows of character classes and their tags, both (windows, steps), by Adam."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    start = [draw(n_classes, 4 * HIDDEN), draw(n_classes, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN)]
    weights = [*start, draw(2 * HIDDEN, n_tags), np.zeros(n_tags, np.float32), np.zeros((n_tags, n_tags), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    model = lambda: Tagger((weights[0], weights[1]), (weights[2], weights[3]), *weights[4:])
    for step in range(1, steps + 1 if len(x) else 1):
        chosen = rng.integers(0, len(x), batch)
        own, wanted, now = x[chosen].T, tags[chosen].T, model()
        hidden, traces = _forward(now, own, True)
        by_score, by_move = _crf_gradient(hidden @ now.output + now.bias, now.moves, wanted)
        gradients = [np.zeros_like(w) for w in weights]
        gradients[4] = np.einsum("tnh,tnk->hk", hidden, by_score)
        gradients[5], gradients[6] = by_score.sum(axis=(0, 1)), by_move
        by_hidden = by_score @ now.output.T
        for way in (0, 1):
            dh = dc = np.zeros((batch, HIDDEN), dtype=np.float32)
            for t, (keep, take, show, new), (h, c), after in reversed(traces[way]):
                dh = dh + by_hidden[t, :, way * HIDDEN: (way + 1) * HIDDEN]
                flat = np.tanh(after)
                dc = dc + dh * show * (1 - flat**2)
                dz = np.concatenate(
                    [dc * c * keep * (1 - keep), dc * new * take * (1 - take), dh * flat * show * (1 - show), dc * take * (1 - new**2)], axis=1
                )
                np.add.at(gradients[way], own[t], dz)
                gradients[2 + way] += h.T @ dz
                dh, dc = dz @ now.recurrent[way].T, dc * keep
        for i, g in enumerate(gradients):
            g = np.clip(g, -1, 1)
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            pace = 0.02 * (1 - step / (steps + 1)) / (1 - 0.9**step)
            weights[i] = (weights[i] - pace * first[i] / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model()


def decode(model: Tagger, x: np.ndarray) -> np.ndarray:
    """The best tags of windows of character classes, both (windows, steps)."""
    hidden, _ = _forward(model, x.T)
    scores = hidden @ model.output + model.bias
    best = scores[0]
    back = np.zeros(scores.shape, dtype=np.int8)
    for t in range(1, len(scores)):
        paths = best[:, :, None] + model.moves
        back[t] = paths.argmax(axis=1)
        best = paths.max(axis=1) + scores[t]
    tags = np.zeros(x.T.shape, dtype=np.int8)
    tags[-1] = best.argmax(axis=1)
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t][np.arange(x.shape[0]), tags[t]]
    return tags.T
