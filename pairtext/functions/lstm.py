"""LSTM encoder-decoder arithmetic on NumPy arrays, batched over sequences of equal length.

Standard formulation (Hochreiter and Schmidhuber 1997, with the forget gate of Gers et al.
2000): ``z = x·W + h·U + b`` is split into four equal blocks taken as the input, forget,
cell and output gates ``i, f, g, o``; ``c' = σ(f)·c + σ(i)·tanh(g)`` and
``h' = σ(o)·tanh(c')``. The encoder starts from zeros; the decoder starts from the
encoder's final state (Sutskever et al. 2014) and each of its steps emits
``softmax(h·V + d)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Floor applied to probabilities inside the logarithm of the cross-entropy.
PROB_FLOOR = 1e-7


@dataclass(frozen=True)
class LstmCell:
    W: np.ndarray  # (input width, 4 * units)
    U: np.ndarray  # (units, 4 * units)
    b: np.ndarray  # (4 * units,)

    @property
    def units(self) -> int:
        return self.U.shape[0]

    @property
    def input_width(self) -> int:
        return self.W.shape[0]


@dataclass(frozen=True)
class Seq2Seq:
    encoder: LstmCell
    decoder: LstmCell
    V: np.ndarray  # (units, classes)
    d: np.ndarray  # (classes,)

    @property
    def classes(self) -> int:
        return self.V.shape[1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def step(cell: LstmCell, x: np.ndarray, h: np.ndarray, c: np.ndarray):
    """One step for a batch: x (n, in), h and c (n, units) → new (h, c)."""
    z = x @ cell.W + h @ cell.U + cell.b
    u = cell.units
    i, f, g, o = z[:, :u], z[:, u:2 * u], z[:, 2 * u:3 * u], z[:, 3 * u:]
    c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
    h = _sigmoid(o) * np.tanh(c)
    return h, c


def run(cell: LstmCell, xs: np.ndarray, h: np.ndarray | None = None,
        c: np.ndarray | None = None, keep_steps: bool = False):
    """Run ``xs`` (n, steps, in) from (h, c) (zeros when omitted).

    Returns the final (h, c) and, with ``keep_steps``, the hidden state of every step as
    an array (n, steps, units).
    """
    n = xs.shape[0]
    if h is None:
        h = np.zeros((n, cell.units))
        c = np.zeros((n, cell.units))
    hs = []
    for t in range(xs.shape[1]):
        h, c = step(cell, xs[:, t, :], h, c)
        if keep_steps:
            hs.append(h)
    steps = np.stack(hs, axis=1) if keep_steps and hs else np.zeros((n, 0, cell.units))
    return h, c, steps


def generate(model: Seq2Seq, xs: np.ndarray, steps: int) -> np.ndarray:
    """Classes (n, steps) that the decoder chooses when it reads its own last choice each time.

    Its first step reads zeros. The likeliest class is chosen, the lowest of several.
    """
    h, c, _ = run(model.encoder, xs)
    last, chosen = np.zeros((len(xs), model.classes)), np.zeros((len(xs), steps), np.int32)
    for t in range(steps):
        h, c = step(model.decoder, last, h, c)
        chosen[:, t] = np.argmax(h @ model.V + model.d, axis=1)
        last = np.eye(model.classes)[chosen[:, t]]
    return chosen


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    e = np.exp(shifted)
    return e / e.sum(axis=-1, keepdims=True)


def decode(model: Seq2Seq, inputs: np.ndarray, decoder_inputs: np.ndarray):
    """Encoder final state and per-step decoder probabilities (n, steps, classes)."""
    h, c, _ = run(model.encoder, inputs)
    _, _, hs = run(model.decoder, decoder_inputs, h, c, keep_steps=True)
    return h, c, softmax(hs @ model.V + model.d)


# --- training: gradients by backpropagation through time -----------------------------

PARAM_ORDER = (("encoder", "W"), ("encoder", "U"), ("encoder", "b"),
               ("decoder", "W"), ("decoder", "U"), ("decoder", "b"),
               ("dense", "V"), ("dense", "d"))


def to_arrays(model: Seq2Seq) -> dict[tuple[str, str], np.ndarray]:
    return {("encoder", "W"): model.encoder.W, ("encoder", "U"): model.encoder.U,
            ("encoder", "b"): model.encoder.b, ("decoder", "W"): model.decoder.W,
            ("decoder", "U"): model.decoder.U, ("decoder", "b"): model.decoder.b,
            ("dense", "V"): model.V, ("dense", "d"): model.d}


def from_arrays(p: dict[tuple[str, str], np.ndarray]) -> Seq2Seq:
    return Seq2Seq(LstmCell(p["encoder", "W"], p["encoder", "U"], p["encoder", "b"]),
                   LstmCell(p["decoder", "W"], p["decoder", "U"], p["decoder", "b"]),
                   p["dense", "V"], p["dense", "d"])


def flatten(model: Seq2Seq) -> np.ndarray:
    arrays = to_arrays(model)
    return np.concatenate([arrays[k].ravel() for k in PARAM_ORDER])


def unflatten(flat: np.ndarray, like: Seq2Seq) -> Seq2Seq:
    arrays, pos = {}, 0
    for k, a in to_arrays(like).items():
        arrays[k] = flat[pos:pos + a.size].reshape(a.shape)
        pos += a.size
    return from_arrays(arrays)


def init_model(input_width: int, decoder_width: int, units: int, classes: int,
               seed: int = 0) -> Seq2Seq:
    """Glorot-uniform weights, zero biases except a forget-gate bias of one."""
    rng = np.random.default_rng(seed)

    def glorot(rows, cols):
        limit = np.sqrt(6.0 / (rows + cols))
        return rng.uniform(-limit, limit, size=(rows, cols))

    def bias():
        b = np.zeros(4 * units)
        b[units:2 * units] = 1.0
        return b

    return Seq2Seq(LstmCell(glorot(input_width, 4 * units), glorot(units, 4 * units), bias()),
                   LstmCell(glorot(decoder_width, 4 * units), glorot(units, 4 * units), bias()),
                   glorot(units, classes), np.zeros(classes))


def _forward_cached(cell: LstmCell, xs: np.ndarray, h: np.ndarray, c: np.ndarray):
    cache = []
    u = cell.units
    for t in range(xs.shape[1]):
        x = xs[:, t, :]
        z = x @ cell.W + h @ cell.U + cell.b
        i, f = _sigmoid(z[:, :u]), _sigmoid(z[:, u:2 * u])
        g, o = np.tanh(z[:, 2 * u:3 * u]), _sigmoid(z[:, 3 * u:])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        cache.append((x, h, c, i, f, g, o, tc))
        h, c = h_new, c_new
    return h, c, cache


def _backward_cell(cell: LstmCell, cache, dhs: list[np.ndarray] | None, dh: np.ndarray,
                   dc: np.ndarray, grads: dict[str, np.ndarray]):
    """Walk ``cache`` backwards; ``dhs[t]`` is the loss gradient on step t's output."""
    for t in reversed(range(len(cache))):
        x, h_prev, c_prev, i, f, g, o, tc = cache[t]
        if dhs is not None:
            dh = dh + dhs[t]
        do = dh * tc
        dct = dc + dh * o * (1.0 - tc * tc)
        dz = np.concatenate([dct * g * i * (1.0 - i), dct * c_prev * f * (1.0 - f),
                             dct * i * (1.0 - g * g), do * o * (1.0 - o)], axis=1)
        grads["W"] += x.T @ dz
        grads["U"] += h_prev.T @ dz
        grads["b"] += dz.sum(axis=0)
        dh = dz @ cell.U.T
        dc = dct * f
    return dh, dc


def loss_and_gradient(model: Seq2Seq, inputs: np.ndarray, decoder_inputs: np.ndarray,
                      targets: np.ndarray) -> tuple[float, int, np.ndarray]:
    """Summed cross-entropy ``−Σ y·ln p`` over all decoder steps, the step count, and the
    gradient of that sum as a flat vector in ``PARAM_ORDER``.

    Shapes: inputs (n, Te, in), decoder_inputs (n, Td, dec_in), targets (n, Td, classes);
    targets are weights, not necessarily normalized.
    """
    n = inputs.shape[0]
    units = model.encoder.units
    h0 = np.zeros((n, units))
    h, c, enc_cache = _forward_cached(model.encoder, inputs, h0, h0.copy())
    _, _, dec_cache = _forward_cached(model.decoder, decoder_inputs, h, c)
    # Hidden output of each decoder step, rebuilt from its cached gates.
    outs = [o * tc for (_, _, _, _, _, _, o, tc) in dec_cache]
    loss, dV, dd = 0.0, np.zeros_like(model.V), np.zeros_like(model.d)
    dhs = []
    for t, h_t in enumerate(outs):
        p = softmax(h_t @ model.V + model.d)
        y = targets[:, t, :]
        loss += float(-(y * np.log(np.maximum(p, 1e-300))).sum())
        dlogits = p * y.sum(axis=1, keepdims=True) - y
        dV += h_t.T @ dlogits
        dd += dlogits.sum(axis=0)
        dhs.append(dlogits @ model.V.T)
    dec_g = {k: np.zeros_like(v) for k, v in (("W", model.decoder.W), ("U", model.decoder.U),
                                             ("b", model.decoder.b))}
    enc_g = {k: np.zeros_like(v) for k, v in (("W", model.encoder.W), ("U", model.encoder.U),
                                             ("b", model.encoder.b))}
    zeros = np.zeros((n, units))
    dh, dc = _backward_cell(model.decoder, dec_cache, dhs, zeros, zeros.copy(), dec_g)
    _backward_cell(model.encoder, enc_cache, None, dh, dc, enc_g)
    grads = {("encoder", "W"): enc_g["W"], ("encoder", "U"): enc_g["U"], ("encoder", "b"): enc_g["b"],
             ("decoder", "W"): dec_g["W"], ("decoder", "U"): dec_g["U"], ("decoder", "b"): dec_g["b"],
             ("dense", "V"): dV, ("dense", "d"): dd}
    flat = np.concatenate([grads[k].ravel() for k in PARAM_ORDER])
    return loss, n * decoder_inputs.shape[1], flat
