"""A gated recurrent language model in numpy with a class-factored softmax.

Frequent words are symbols of their own, in classes of similar frequency; all
other words share a class with words of the same ending. The recurrent state
predicts the class and, for frequent words, the word in its class.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16  # components of the recurrent state
CLASS = 64  # frequent words in a class
ENDINGS = 32  # classes of the other words, whose symbols follow those of the frequent ones
WINDOW = 24  # steps that errors travel back, and that are scored at a time
PIECE = 20 * WINDOW  # a text trains in pieces of this length, each from an empty state


def frequent_words(different: int) -> int:
    """Words with symbols of their own: one in 256 different words, from 512 to 8192."""
    return CLASS * min(max(different // (256 * CLASS), 8), 128)


def symbol_class(symbols: np.ndarray, frequent: int) -> np.ndarray:
    return np.where(symbols < frequent, symbols // CLASS, symbols - frequent + frequent // CLASS)


def initial_weights(counts: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Weights that predict every symbol by its count, whatever came before."""
    rng = np.random.default_rng(seed)
    part, frequent = counts + 1e-3, len(counts) - ENDINGS
    by_class = np.bincount(symbol_class(np.arange(len(counts)), frequent), part)
    return {k: v.astype(np.float32) for k, v in {
        "input": rng.normal(0, 0.5, (len(counts), 3 * WIDTH)),
        "state": rng.normal(0, 0.5 / WIDTH**0.5, (WIDTH, 3 * WIDTH)),
        "classes": np.zeros((WIDTH, len(by_class))), "class_bias": np.log(by_class / by_class.sum()),
        "words": np.zeros((frequent // CLASS, WIDTH, CLASS)),
        "word_bias": np.log(part[:frequent]).reshape(-1, CLASS),
    }.items()}


def flatten(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflatten(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    return {k: v.reshape(w.shape).astype(np.float32) for (k, w), v in zip(like.items(), np.split(flat, cuts), strict=True)}


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(w: dict, state: np.ndarray, symbols: np.ndarray, keep: list | None) -> tuple[np.ndarray, np.ndarray]:
    """States before each symbol of a window (steps by texts), and the state after it."""
    before = np.empty((*symbols.shape, WIDTH), np.float32)
    for t, now in enumerate(symbols):
        before[t] = state
        x, u = w["input"][now], state @ w["state"]
        gates = _sigmoid(x[:, :2 * WIDTH] + u[:, :2 * WIDTH])
        reset, hold = gates[:, :WIDTH], gates[:, WIDTH:]
        new = np.tanh(x[:, 2 * WIDTH:] + reset * u[:, 2 * WIDTH:])
        if keep is not None:
            keep.append((u[:, 2 * WIDTH:], reset, hold, new))
        state = new + hold * (state - new)
    return before, state


def _predict(w: dict, states: np.ndarray, symbols: np.ndarray, grads: dict | None, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state; with ``grads``, also the error of the states."""
    classes = len(w["words"])
    kinds, rows = symbol_class(symbols, classes * CLASS), np.arange(len(symbols))
    logs = _log_softmax(states @ w["classes"] + w["class_bias"])
    total = logs[rows, kinds]
    back = None
    if grads is not None:
        error = np.exp(logs)
        error[rows, kinds] -= 1
        error *= weight[:, None]
        grads["classes"] += states.T @ error
        grads["class_bias"] += error.sum(axis=0)
        back = error @ w["classes"].T
    order = np.argsort(kinds, kind="stable")
    cuts = np.searchsorted(kinds[order], np.arange(classes + 1))
    for k in range(classes):
        own = order[cuts[k]:cuts[k + 1]]
        if len(own):
            logs, word = _log_softmax(states[own] @ w["words"][k] + w["word_bias"][k]), symbols[own] % CLASS
            total[own] += logs[np.arange(len(own)), word]
            if grads is not None:
                error = np.exp(logs)
                error[np.arange(len(own)), word] -= 1
                error *= weight[own, None]
                grads["words"][k] += states[own].T @ error
                grads["word_bias"][k] += error.sum(axis=0)
                back[own] += error @ w["words"][k].T
    return total, back


def _travel_back(w: dict, symbols: np.ndarray, before: np.ndarray, kept: list, errors: np.ndarray, grads: dict) -> None:
    """Add the recurrent part's gradients; ``errors`` belong to the states ``before`` each step."""
    after = np.zeros_like(errors[0])
    d_input, d_state = (np.empty((*symbols.shape, 3 * WIDTH), np.float32) for _ in range(2))
    for t in range(len(symbols) - 1, -1, -1):
        u, reset, hold, new = kept[t]
        d_new = after * (1 - hold) * (1 - new * new)
        d_input[t, :, :WIDTH] = d_new * u * reset * (1 - reset)
        d_input[t, :, WIDTH:2 * WIDTH] = after * (before[t] - new) * hold * (1 - hold)
        d_input[t, :, 2 * WIDTH:] = d_new
        d_state[t, :, :2 * WIDTH] = d_input[t, :, :2 * WIDTH]
        d_state[t, :, 2 * WIDTH:] = d_new * reset
        after = after * hold + d_state[t] @ w["state"].T + errors[t]
    grads["state"] += before.reshape(-1, WIDTH).T @ d_state.reshape(-1, 3 * WIDTH)
    order = np.argsort(symbols.ravel(), kind="stable")
    met, first = np.unique(symbols.ravel()[order], return_index=True)
    grads["input"][met] += np.add.reduceat(d_input.reshape(-1, 3 * WIDTH)[order], first)


def _windows(texts: list[np.ndarray]):
    """Texts side by side, longest first, in windows: their order, the window's symbols and which of them are real."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    for at in range(0, int(sizes[0]) if len(sizes) else 0, WINDOW):
        active = order[:np.searchsorted(-sizes, -at, "left")]
        longest = min(WINDOW, int(sizes[0]) - at)
        block = np.zeros((longest, len(active)), np.int32)
        for i, n in enumerate(active):
            part = texts[n][at:at + longest]
            block[:len(part), i] = part
        yield active, block, at + np.arange(longest)[:, None] < sizes[:len(active)]


def log_likelihoods(w: dict, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each whole text, its state carried from window to window."""
    total, state = np.zeros(len(texts)), np.zeros((len(texts), WIDTH), np.float32)
    for active, symbols, real in _windows(texts):
        before, state = _recur(w, state[:len(active)], symbols, None)
        real = real.ravel()
        logs = np.zeros(real.shape)
        logs[real] = _predict(w, before.reshape(-1, WIDTH)[real], symbols.ravel()[real], None, real)[0]
        total[active] += logs.reshape(symbols.shape).sum(axis=0)
    return total


def train(w: dict, texts: list[np.ndarray], rate: float = 0.2, together: int = 128, seed: int = 5) -> dict:
    """One pass of truncated backpropagation over all of ``texts`` with per-weight step sizes; returns new weights.

    Pieces of similar length learn side by side, in an order of their own.
    """
    w = {k: v.copy() for k, v in w.items()}
    seen = {k: np.full_like(v, 1e-4) for k, v in w.items()}
    pieces = sorted((t[at:at + PIECE] for t in texts for at in range(0, len(t), PIECE)), key=len)
    for at in np.random.default_rng(seed).permutation(range(0, len(pieces), together)):
        batch = pieces[at:at + together]
        state = np.zeros((len(batch), WIDTH), np.float32)
        for active, symbols, real in _windows(batch):
            grads, kept = {k: np.zeros_like(v) for k, v in w.items()}, []
            before, state = _recur(w, state[:len(active)], symbols, kept)
            weight = (real.ravel() / real.sum()).astype(np.float32)
            _, errors = _predict(w, before.reshape(-1, WIDTH), symbols.ravel(), grads, weight)
            _travel_back(w, symbols, before, kept, errors.reshape(before.shape), grads)
            for k, g in grads.items():
                seen[k] += g * g
                w[k] -= rate * g / np.sqrt(seen[k])
    return w
