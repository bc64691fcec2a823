"""A small stacked LSTM regressor in NumPy: forward pass, backpropagation through time, Adam.

It runs inside Spark tasks on one partition's windows at a time (see
``immunage.operators.recurrent``); parameters travel as one flat float vector.
"""

from __future__ import annotations

import numpy as np

#: Windows that are predicted at once, so that the values of a step stay in a core's cache.
BLOCK = 128


def _sigmoid(a):
    return 1.0 / (1.0 + np.exp(-np.clip(a, -40, 40)))


def init_params(n_in: int, hidden: int, layers: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    bound = 1.0 / np.sqrt(hidden)
    params = {}
    size = n_in
    for layer in range(layers):
        params[f"W{layer}"] = rng.uniform(-bound, bound, (4 * hidden, size + hidden))
        params[f"b{layer}"] = np.zeros(4 * hidden)
        params[f"b{layer}"][hidden:2 * hidden] = 1.0
        size = hidden
    params["Wy"] = rng.uniform(-bound, bound, hidden)
    params["by"] = np.zeros(1)
    return params


def param_names(layers: int) -> list[str]:
    return [n for layer in range(layers) for n in (f"W{layer}", f"b{layer}")] + ["Wy", "by"]


def flatten(params: dict[str, np.ndarray], layers: int) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in param_names(layers)])


def unflatten(flat: np.ndarray, n_in: int, hidden: int, layers: int) -> dict[str, np.ndarray]:
    shapes = {}
    size = n_in
    for layer in range(layers):
        shapes[f"W{layer}"] = (4 * hidden, size + hidden)
        shapes[f"b{layer}"] = (4 * hidden,)
        size = hidden
    shapes["Wy"], shapes["by"] = (hidden,), (1,)
    out, pos = {}, 0
    for n in param_names(layers):
        k = int(np.prod(shapes[n]))
        out[n] = np.asarray(flat[pos:pos + k], dtype=float).reshape(shapes[n])
        pos += k
    return out


def forward(params: dict[str, np.ndarray], X: np.ndarray, hidden: int, layers: int):
    """Predictions for windows X (batch, steps, inputs) and the cache for the backward pass."""
    B, T, _ = X.shape
    seq, caches = X, []
    for layer in range(layers):
        W, b = params[f"W{layer}"], params[f"b{layer}"]
        h, c = np.zeros((B, hidden)), np.zeros((B, hidden))
        outs, cache = [], []
        for t in range(T):
            z = np.concatenate([seq[:, t, :], h], axis=1)
            a = z @ W.T + b
            i, f = _sigmoid(a[:, :hidden]), _sigmoid(a[:, hidden:2 * hidden])
            o, g = _sigmoid(a[:, 2 * hidden:3 * hidden]), np.tanh(a[:, 3 * hidden:])
            c_new = f * c + i * g
            tc = np.tanh(c_new)
            h = o * tc
            cache.append((z, i, f, o, g, c, tc))
            c = c_new
            outs.append(h)
        seq = np.stack(outs, axis=1)
        caches.append(cache)
    pred = seq[:, -1, :] @ params["Wy"] + params["by"][0]
    return pred, (caches, seq)


def predict(params: dict[str, np.ndarray], X: np.ndarray, hidden: int, layers: int, block: int = BLOCK) -> np.ndarray:
    """Predictions for windows X as ``forward`` gives them, in memory that doesn't grow with their number."""
    gates = gate_weights(params, hidden, layers)
    parts = [advance(gates, params, X[at:at + block], initial_state(len(X[at:at + block]), hidden, layers))
             for at in range(0, len(X), block)]
    return np.concatenate(parts) if parts else np.empty(0)


def gate_weights(params: dict[str, np.ndarray], hidden: int, layers: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per layer: weights of its inputs and of its own state, and the bias, for ``advance``.

    A sigmoid is (1 + tanh(a / 2)) / 2, so with halved weights one tanh serves all four gates.
    """
    half = np.r_[np.full(3 * hidden, 0.5), np.ones(hidden)]
    out = []
    for layer in range(layers):
        W = params[f"W{layer}"].T * half
        out.append((np.ascontiguousarray(W[:-hidden]), np.ascontiguousarray(W[-hidden:]), params[f"b{layer}"] * half))
    return out


def initial_state(n: int, hidden: int, layers: int) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.zeros((n, hidden)), np.zeros((n, hidden)))] * layers


def advance(gates, params: dict[str, np.ndarray], X: np.ndarray, state: list[tuple[np.ndarray, np.ndarray]],
            seen: list | None = None) -> np.ndarray:
    """Predictions after the steps in X, going on from ``state``: output and cell of each layer.

    The state before each step is added to ``seen``, if given; no state is changed in place.
    """
    hidden = len(params["Wy"])
    a, own = np.empty((2, len(X), 4 * hidden))  # written anew in each step, which is faster than new arrays
    for t in range(X.shape[1]):
        if seen is not None:
            seen.append(state)
        below, following = X[:, t], []
        for (from_below, from_own, bias), (h, c) in zip(gates, state):
            np.matmul(below, from_below, out=a)
            a += np.matmul(h, from_own, out=own)
            a += bias
            np.tanh(a, out=a)
            a[:, :3 * hidden] += 1
            a[:, :3 * hidden] *= 0.5
            c = a[:, hidden:2 * hidden] * c
            c += a[:, :hidden] * a[:, 3 * hidden:]
            below = np.tanh(c)
            below *= a[:, 2 * hidden:3 * hidden]
            following.append((below, c))
        state = following
    return state[-1][0] @ params["Wy"] + params["by"][0]


def backward(params: dict[str, np.ndarray], cache, dpred: np.ndarray, hidden: int, layers: int) -> dict:
    """Gradients of sum(dpred * pred) with respect to every parameter."""
    caches, top = cache
    B, T, _ = top.shape
    grads = {"Wy": top[:, -1, :].T @ dpred, "by": np.array([dpred.sum()])}
    dseq = np.zeros((B, T, hidden))
    dseq[:, -1, :] = np.outer(dpred, params["Wy"])
    for layer in reversed(range(layers)):
        W = params[f"W{layer}"]
        n_in = W.shape[1] - hidden
        dW, db = np.zeros_like(W), np.zeros(W.shape[0])
        dinp = np.zeros((B, T, n_in))
        dh_next, dc_next = np.zeros((B, hidden)), np.zeros((B, hidden))
        for t in reversed(range(T)):
            z, i, f, o, g, c_prev, tc = caches[layer][t]
            dh = dseq[:, t, :] + dh_next
            dc = dh * o * (1 - tc ** 2) + dc_next
            da = np.concatenate([dc * g * i * (1 - i), dc * c_prev * f * (1 - f),
                                 dh * tc * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            dc_next = dc * f
            dW += da.T @ z
            db += da.sum(axis=0)
            dz = da @ W
            dinp[:, t, :] = dz[:, :n_in]
            dh_next = dz[:, n_in:]
        grads[f"W{layer}"], grads[f"b{layer}"] = dW, db
        dseq = dinp
    return grads


def train(params: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray, hidden: int, layers: int,
          lr: float = 1e-3, batch: int = 32, seed: int = 0, moments: list[dict[str, np.ndarray]] | None = None,
          steps: int = 0) -> tuple[dict[str, np.ndarray], list[dict[str, np.ndarray]], float]:
    """One pass of minibatch Adam over (X, y); returns the new parameters, the optimiser's moments and
    the mean loss.  A later pass goes on from the ``moments`` and number of ``steps`` of those before it."""
    rng = np.random.default_rng(seed)
    m, v = moments or [{k: np.zeros_like(p) for k, p in params.items()} for _ in range(2)]
    order = rng.permutation(len(y))
    losses, step = [], steps
    for start in range(0, len(y), batch):
        idx = order[start:start + batch]
        pred, cache = forward(params, X[idx], hidden, layers)
        err = pred - y[idx]
        losses.append(float(np.mean(err ** 2)) * len(idx))
        grads = backward(params, cache, 2.0 * err / len(idx), hidden, layers)
        step += 1
        for k in params:
            m[k] = 0.9 * m[k] + 0.1 * grads[k]
            v[k] = 0.999 * v[k] + 0.001 * grads[k] ** 2
            mh, vh = m[k] / (1 - 0.9 ** step), v[k] / (1 - 0.999 ** step)
            params[k] = params[k] - lr * mh / (np.sqrt(vh) + 1e-8)
    return params, [m, v], float(np.sum(losses) / max(len(y), 1))
