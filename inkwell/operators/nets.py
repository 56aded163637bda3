"""Classifier kernels used inside Spark tasks: forward, backward and AdamW.

Two specs share one interface:

* ``LinearSpec``: logits = W x + b over 784 normalised pixels.
* ``CnnSpec``: three 3x3 convolution stages (32, 64, 128 channels), each
  with batch norm and ReLU, 2x2 max pooling after the first two, global
  average pooling, dropout 0.25 and a linear head. That is 93,120 + 129 C
  parameters (94,410 for 10 classes).

Parameters, gradients and optimiser moments are dicts of float32 arrays so
shard results can be averaged by name. The kernels see one mini-batch at a
time; Spark decides which rows form the batch and where it runs.
"""

from __future__ import annotations

import numpy as np

SIDE = 28
# Library defaults of the layers: batch-norm epsilon and momentum, AdamW betas and epsilon.
BN_EPS = 1e-5
BN_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8
WEIGHT_DECAY = 1e-4
DROPOUT = 0.25


def _uniform(rng: np.random.Generator, shape, fan_in: int) -> np.ndarray:
    bound = 1.0 / np.sqrt(fan_in)
    return rng.uniform(-bound, bound, size=shape).astype(np.float32)


def softmax_cross_entropy(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(per-row loss, probabilities, d mean-loss / d z)."""
    z = z.astype(np.float64)
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    p = e / s
    loss = np.log(s[:, 0]) + m[:, 0] - z[np.arange(len(y)), y]
    dz = p.copy()
    dz[np.arange(len(y)), y] -= 1.0
    return loss, p, (dz / len(y)).astype(np.float32)


# ------------------------------------------------------------------ linear

class LinearSpec:
    name = "linear"

    def __init__(self, n_classes: int, width: int = SIDE * SIDE):
        self.n_classes = n_classes
        self.width = width

    def init(self, seed: int) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        return {"weight": _uniform(rng, (self.n_classes, self.width), self.width),
                "bias": _uniform(rng, (self.n_classes,), self.width)}

    def buffers(self) -> tuple[str, ...]:
        return ()

    def forward(self, params, x, train=False, rng=None):
        z = x @ params["weight"].T + params["bias"]
        return z, (x,)

    def scorer(self, params, block: int, dtype=np.float32):
        return lambda x: self.forward(params, x)[0]

    def backward(self, params, cache, dz):
        (x,) = cache
        return {"weight": dz.T @ x, "bias": dz.sum(axis=0)}


# --------------------------------------------------------------------- CNN

# Images lie as (N, H, W, C), so every kernel works on rows of C neighbouring values.

# Images whose patches are cut and multiplied together, small enough for the processor's cache.
BLOCK = 16


def patches(padded: np.ndarray) -> np.ndarray:
    """(N, H + 2, W + 2, C) -> (N*H*W, 9*C) patches of a 3x3 kernel."""
    n, h, w, c = padded.shape
    near = np.concatenate([padded[:, i:i + h - 2, j:j + w - 2] for i in range(3) for j in range(3)], axis=3)
    return near.reshape(n * (h - 2) * (w - 2), 9 * c)


def fill_patches(padded: np.ndarray, out: np.ndarray) -> None:
    """The same patches written to ``out``, three neighbours at a time."""
    n, h, w, c = padded.shape
    near = np.lib.stride_tricks.sliding_window_view(padded.reshape(n, h, w * c), 3 * c, axis=2)[:, :, ::c]
    rows = out.reshape(n, h - 2, w - 2, 3, 3 * c)
    for i in range(3):
        rows[:, :, :, i] = near[:, i:i + h - 2]


def bordered(x: np.ndarray) -> np.ndarray:
    return np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))


def kernel_matrix(weight: np.ndarray) -> np.ndarray:
    """(Cout, Cin, 3, 3) -> (9*Cin, Cout), as patches are laid out."""
    return weight.transpose(2, 3, 1, 0).reshape(-1, len(weight))


def conv_forward(padded, weight, bias):
    n, h, w, _ = padded.shape
    kernel = kernel_matrix(weight)
    out = np.empty((n, h - 2, w - 2, len(weight)), padded.dtype)
    for at in range(0, n, BLOCK):
        part = out[at:at + BLOCK]
        np.matmul(patches(padded[at:at + BLOCK]), kernel, out=part.reshape(-1, len(weight)))
    out += bias
    return out


def conv_backward(dout, padded, weight, inputs: bool = True):
    """Gradients of the input (None unless ``inputs``), weight and bias; patches are cut again, not kept."""
    n, h, w, cout = dout.shape
    cin = padded.shape[3]
    dkernel = np.zeros((9 * cin, cout), dout.dtype)
    dx = np.zeros(padded.shape, dout.dtype) if inputs else None
    back = kernel_matrix(weight).reshape(9, cin, cout).transpose(0, 2, 1)
    for at in range(0, n, BLOCK):
        d = dout[at:at + BLOCK].reshape(-1, cout)
        dkernel += patches(padded[at:at + BLOCK]).T @ d
        if inputs:
            for k in range(9):
                i, j = divmod(k, 3)
                dx[at:at + BLOCK, i:i + h, j:j + w] += (d @ back[k]).reshape(-1, h, w, cin)
    dw = dkernel.reshape(3, 3, cin, cout).transpose(3, 2, 0, 1)
    return None if dx is None else dx[:, 1:-1, 1:-1], dw, column_sums(dout)


def column_sums(x: np.ndarray) -> np.ndarray:
    rows = x.reshape(-1, x.shape[-1])
    return np.ones(len(rows), x.dtype) @ rows


def bn_forward(x, gamma, beta):
    """Normalise ``x`` in place by the batch's own mean and variance; also returns both and the scaled result."""
    m = x.size // x.shape[-1]
    mu = column_sums(x) / m
    x -= mu
    var = column_sums(x * x) / m
    inv = 1.0 / np.sqrt(var + BN_EPS)
    x *= inv
    return x * gamma + beta, (x, inv), mu, var


def bn_backward(dy, cache, gamma):
    xhat, inv = cache
    m = dy.size // dy.shape[-1]
    dgamma, dbeta = column_sums(dy * xhat), column_sums(dy)
    dx = xhat * (-dgamma / m)
    dx += dy
    dx -= dbeta / m
    dx *= gamma * inv
    return dx, dgamma, dbeta


CORNERS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def pool_forward(x):
    """2x2 maxima, and which corner each came from, the first on ties."""
    best, corner = x[:, ::2, ::2], np.zeros((), np.uint8)
    for k, (i, j) in enumerate(CORNERS[1:], 1):
        other = x[:, i::2, j::2]
        corner = np.where(other > best, np.uint8(k), corner)
        best = np.maximum(best, other)
    return best, corner


def pool_backward(dout, corner):
    n, h, w, c = dout.shape
    dx = np.empty((n, 2 * h, 2 * w, c), dout.dtype)
    for k, (i, j) in enumerate(CORNERS):
        np.multiply(dout, corner == k, out=dx[:, i::2, j::2])
    return dx


class CnnSpec:
    name = "cnn"
    CHANNELS = (1, 32, 64, 128)
    STAGES = (1, 2, 3)

    def __init__(self, n_classes: int):
        self.n_classes = n_classes

    def init(self, seed: int) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        p: dict[str, np.ndarray] = {}
        for s in self.STAGES:
            cin, cout = self.CHANNELS[s - 1], self.CHANNELS[s]
            p[f"conv{s}.weight"] = _uniform(rng, (cout, cin, 3, 3), cin * 9)
            p[f"conv{s}.bias"] = _uniform(rng, (cout,), cin * 9)
            p[f"norm{s}.weight"] = np.ones(cout, np.float32)
            p[f"norm{s}.bias"] = np.zeros(cout, np.float32)
            p[f"norm{s}.mean"] = np.zeros(cout, np.float32)
            p[f"norm{s}.var"] = np.ones(cout, np.float32)
        p["linear.weight"] = _uniform(rng, (self.n_classes, 128), 128)
        p["linear.bias"] = _uniform(rng, (self.n_classes,), 128)
        return p

    def buffers(self) -> tuple[str, ...]:
        """Running statistics: averaged across shards, never optimised."""
        return tuple(f"norm{s}.{k}" for s in self.STAGES for k in ("mean", "var"))

    def forward(self, params, x, train=False, rng=None):
        """Scores of a batch, and what :meth:`backward` needs if it is trained on."""
        if not train:
            return self.logits(params, x), None
        h = x.reshape(-1, SIDE, SIDE, 1).astype(params["conv1.weight"].dtype, copy=False)
        caches = []
        for s in self.STAGES:
            padded = bordered(h)
            h = conv_forward(padded, params[f"conv{s}.weight"], params[f"conv{s}.bias"])
            count = h.size // h.shape[-1]
            h, bn, mu, v = bn_forward(h, params[f"norm{s}.weight"], params[f"norm{s}.bias"])
            rm, rv = params[f"norm{s}.mean"], params[f"norm{s}.var"]
            rm *= 1 - BN_MOMENTUM
            rm += BN_MOMENTUM * mu.astype(np.float32)
            rv *= 1 - BN_MOMENTUM
            rv += BN_MOMENTUM * (v * count / max(count - 1, 1)).astype(np.float32)
            # The largest of four values is positive exactly if any is, so pooling first leaves less to clip.
            h, corner = pool_forward(h) if s < 3 else (h, None)
            h = np.maximum(h, 0)
            caches.append((padded, bn, h > 0, corner))
        feat = h.mean(axis=(1, 2))
        mask = (rng.random(feat.shape) >= DROPOUT).astype(feat.dtype) / (1 - DROPOUT)
        feat = feat * mask
        z = feat @ params["linear.weight"].T + params["linear.bias"]
        return z, (caches, feat, mask)

    def logits(self, params, x):
        return self.scorer(params, len(x), x.dtype)(x)

    def scorer(self, params, block: int, dtype=np.float32):
        """The trained network's scores, as a function of up to ``block`` images.

        Normalisation is part of the kernels. These and the memory for patches are prepared once for all blocks.
        """
        dtype = np.result_type(dtype, np.float32)
        stages = []
        for s in self.STAGES:
            scale = params[f"norm{s}.weight"] / np.sqrt(params[f"norm{s}.var"] + BN_EPS)
            weight = kernel_matrix(params[f"conv{s}.weight"] * scale[:, None, None, None]).astype(np.float32)
            bias = (params[f"conv{s}.bias"] - params[f"norm{s}.mean"]) * scale + params[f"norm{s}.bias"]
            side = SIDE >> (s - 1)
            padded = np.zeros((block, side + 2, side + 2, self.CHANNELS[s - 1]), dtype)
            stages.append((weight, bias.astype(np.float32), padded, np.empty((block * side * side, len(weight)), dtype),
                           np.empty((block * side * side, len(bias)), dtype)))

        def score(x):
            h = x.reshape(-1, SIDE, SIDE, 1)
            for weight, bias, padded, near, out in stages:
                n, side = h.shape[:2]
                rows = n * side * side
                padded[:n, 1:-1, 1:-1] = h
                fill_patches(padded[:n], near[:rows])
                h = np.matmul(near[:rows], weight, out=out[:rows]).reshape(n, side, side, -1)
                if padded is not stages[-1][2]:
                    h = np.maximum(h[:, ::2], h[:, 1::2])
                    h = np.maximum(h[:, :, ::2], h[:, :, 1::2])
                h += bias
                np.maximum(h, 0, out=h)
            return h.mean(axis=(1, 2)) @ params["linear.weight"].T + params["linear.bias"]
        return score

    def backward(self, params, cache, dz):
        caches, feat, mask = cache
        g = {"linear.weight": dz.T @ feat, "linear.bias": dz.sum(axis=0)}
        positive = caches[-1][2]
        dh = (dz @ params["linear.weight"] * mask / (positive.shape[1] * positive.shape[2]))[:, None, None, :]
        for s in reversed(self.STAGES):
            padded, bn, positive, corner = caches[s - 1]
            dh = dh * positive
            if corner is not None:
                dh = pool_backward(dh, corner)
            dh, g[f"norm{s}.weight"], g[f"norm{s}.bias"] = bn_backward(dh, bn, params[f"norm{s}.weight"])
            dh, g[f"conv{s}.weight"], g[f"conv{s}.bias"] = conv_backward(dh, padded, params[f"conv{s}.weight"], s > 1)
        return g


def infer(spec, params, x: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """Logits (float32) of images, a block at a time, so that a block's patches stay in the processor's cache."""
    score = spec.scorer(params, block, x.dtype)
    return np.concatenate([score(x[i:i + block]) for i in range(0, len(x), block)]).astype(np.float32)


SPECS = {"linear": LinearSpec, "cnn": CnnSpec}


def make_spec(name: str, n_classes: int):
    return SPECS[name](n_classes)


# ------------------------------------------------------------------ AdamW

def adamw_step(params, grads, m, v, t: int, lr: float, weight_decay: float = WEIGHT_DECAY) -> None:
    """One AdamW update in place (decoupled weight decay, bias-corrected)."""
    b1, b2 = ADAM_BETAS
    c1 = 1 - b1 ** t
    c2 = 1 - b2 ** t
    for k, g in grads.items():
        p = params[k]
        p *= 1 - lr * weight_decay
        m[k] = b1 * m[k] + (1 - b1) * g
        v[k] = b2 * v[k] + (1 - b2) * g * g
        p -= (lr * (m[k] / c1) / (np.sqrt(v[k] / c2) + ADAM_EPS)).astype(p.dtype)


def zeros_like(params, skip=()) -> dict[str, np.ndarray]:
    return {k: np.zeros_like(a) for k, a in params.items() if k not in skip}


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays -> bytes (npz, no pickled objects)."""
    import io
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    import io
    with np.load(io.BytesIO(blob), allow_pickle=False) as z:
        return {k: z[k] for k in z.files}
