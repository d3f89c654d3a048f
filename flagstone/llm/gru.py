"""A gated recurrent network over word ids with a class-factored output softmax, in NumPy.

The probability of a word is that of its class times that of the word within the
class.  Training cuts the gradient at window ends but carries the state over;
scoring carries the state through each whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

HIDDEN, WINDOW = 32, 16
#: Frequent words with an own output, and how many of them share a class.
HEAD, CLASS_WORDS = 2048, 32
#: Classes of all other words.
TAIL_CLASSES = 32
HEAD_CLASSES = HEAD // CLASS_WORDS
#: Token outputs that are normalized at once.
OUTPUTS = 1 << 15

Weights = dict[str, np.ndarray]


def initial(head_counts: np.ndarray, tail_counts: np.ndarray) -> Weights:
    """Weights that give every word its share of the training tokens, whatever came before."""
    rng = np.random.default_rng(3)
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    words = np.log(head_counts.reshape(HEAD_CLASSES, CLASS_WORDS) + 1e-3).astype(np.float32)
    classes = np.log(np.concatenate([head_counts.reshape(HEAD_CLASSES, -1).sum(1), tail_counts]) + 0.1).astype(np.float32)
    return {"input": normal(HEAD + TAIL_CLASSES, 3 * HIDDEN), "state": normal(HIDDEN, 3 * HIDDEN), "class": 0 * normal(HIDDEN, len(classes)), "class_bias": classes - classes.max(), "word": 0 * normal(HEAD_CLASSES, HIDDEN, CLASS_WORDS), "word_bias": words - words.max(1, keepdims=True)}


def step(w: Weights, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and the gates that led to it."""
    given, own = w["input"][ids], state @ w["state"]
    gates = given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]
    np.exp(np.negative(gates, out=gates), out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, own[:, 2 * HIDDEN :]


def _softmax(logits: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log of the probability at ``at`` in each row, all probabilities up to a factor, and that factor; overwrites ``logits``."""
    logits -= logits.max(1, keepdims=True)
    picked = logits[np.arange(len(at)), at]
    np.exp(logits, out=logits)
    total = logits.sum(1, keepdims=True)
    return picked - np.log(total[:, 0]), logits, total


def outputs(w: Weights, states: np.ndarray, ids: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of ``ids`` (tail classes stand above ``HEAD``) and, with ``grads``, the loss gradient of the states."""
    classes = np.where(ids < HEAD, ids // CLASS_WORDS, ids - HEAD + HEAD_CLASSES).astype(np.uint8)
    order = np.argsort(classes, kind="stable")
    states, ids, classes = states[order], ids[order], classes[order]
    bounds = np.searchsorted(classes, np.arange(HEAD_CLASSES + 1))
    held = [(c, slice(bounds[c], bounds[c + 1])) for c in np.flatnonzero(np.diff(bounds)).tolist()]
    single, inner = slice(0, bounds[-1]), ids[: bounds[-1]] % CLASS_WORDS
    logits = w["word_bias"][classes[single]]
    for c, rows in held:
        logits[rows] += states[rows] @ w["word"][c]
    logs, shares, total = _softmax(states @ w["class"] + w["class_bias"], classes)
    found, inner_shares, inner_total = _softmax(logits, inner)
    logs[single] += found
    back = np.zeros_like(states)
    if grads is not None:
        shares /= total
        inner_shares /= inner_total
        shares[np.arange(len(ids)), classes] -= 1
        grads["class"] += states.T @ shares
        grads["class_bias"] += shares.sum(0)
        back = shares @ w["class"].T
        inner_shares[np.arange(len(inner)), inner] -= 1
        for c, rows in held:
            grads["word"][c] += states[rows].T @ inner_shares[rows]
            grads["word_bias"][c] += inner_shares[rows].sum(0)
            back[rows] += inner_shares[rows] @ w["word"][c].T
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return logs[place], back[place]


def _sum_by_id(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``ids`` and the sums of their rows of ``values``."""
    order = np.argsort(ids.astype(np.uint16), kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.diff(ids, prepend=-1))
    return ids[first], np.add.reduceat(values[order], first, axis=0)


def window_gradient(w: Weights, ids: np.ndarray, inside: np.ndarray, state: np.ndarray) -> tuple[float, np.ndarray, Weights]:
    """Loss, last state and gradient of one window: ``ids`` has a row per step and one before, ``inside`` masks real tokens.

    The gradient of the input weights has only the rows of the window's words, which ``rows`` names.
    """
    grads = {k: np.zeros_like(v) for k, v in w.items() if k != "input"}
    states, past = [state], []
    for t in range(len(ids) - 1):
        state, *gates = step(w, ids[t], state)
        states.append(state)
        past.append(gates)
    seen = np.stack(states[1:])
    logs, back = outputs(w, seen[inside], ids[1:][inside], grads)
    errors = np.zeros_like(seen)
    errors[inside] = back
    ahead = np.zeros_like(state)
    given = np.zeros((len(past), len(state), 3 * HIDDEN), np.float32)
    for t in range(len(past) - 1, -1, -1):
        keep, reset, new, own = past[t]
        ahead = ahead + errors[t]
        d_new = ahead * (1 - keep) * (1 - new * new)
        d_gates = np.hstack([ahead * (states[t] - new) * keep * (1 - keep), d_new * own * reset * (1 - reset)])
        inner = np.hstack([d_gates, d_new * reset])
        given[t] = np.hstack([d_gates, d_new])
        grads["state"] += states[t].T @ inner
        ahead = ahead * keep + inner @ w["state"].T
    grads["rows"], grads["input"] = _sum_by_id(given.reshape(-1, 3 * HIDDEN), ids[:-1].ravel())
    return -float(logs.sum()), state, grads


def train(w: Weights, texts: Iterator[np.ndarray], start_id: int, lanes: int, rate: float = 0.05) -> int:
    """Improve ``w`` in place on all ids of all ``texts``; returns their number.

    Up to ``lanes`` texts are read side by side, window after window.  Each
    carries its state to its end, then the next text takes its place.
    """
    memory = {k: np.full_like(v, 1e-6) for k, v in w.items()}
    left: list[np.ndarray] = []
    state, done = np.zeros((0, HIDDEN), np.float32), 0
    while True:
        new = [np.append(text.dtype.type(start_id), text) for text in islice(texts, lanes - len(left))]
        left += new
        if not left:
            return done
        state = np.concatenate([state, np.zeros((len(new), HIDDEN), np.float32)])
        length = min(WINDOW, max(map(len, left)) - 1)
        ids, inside = np.full((length + 1, len(left)), start_id), np.zeros((length, len(left)), bool)
        for i, text in enumerate(left):
            part = text[: length + 1]
            ids[: len(part), i], inside[: len(part) - 1, i] = part, True
        _, state, grads = window_gradient(w, ids, inside, state)
        words = grads.pop("rows")
        for k, g in grads.items():
            at = words if k == "input" else slice(None)
            # A fixed divisor, so that a token counts the same however many texts are left.
            g /= lanes * WINDOW
            memory[k][at] += g * g
            w[k][at] -= rate * g / np.sqrt(memory[k][at] + 1e-8)
        done += int(inside.sum())
        going = [i for i, text in enumerate(left) if len(text) > length + 1]
        left, state = [left[i][length:] for i in going], state[going]


def score(w: Weights, ids: np.ndarray, bounds: np.ndarray, start_id: int) -> np.ndarray:
    """Log probability of each whole text; the ids of text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    out = np.zeros(len(order))
    state, last = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), start_id)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for t, n in enumerate(active.tolist()):
        state = step(w, last[:n], state[:n])[0]
        last = ids[starts[:n] + t]
        held.append((state, last))
        size += n
        if size >= OUTPUTS or t + 1 == len(active):
            logs = outputs(w, np.concatenate([s for s, _ in held]), np.concatenate([i for _, i in held]))[0]
            out += np.bincount(np.concatenate([np.arange(len(i)) for _, i in held]), logs, len(out))
            held, size = [], 0
    final = np.zeros(len(order))
    final[order] = out
    return final
