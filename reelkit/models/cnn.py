"""Two-block convolutional digit classifier in NumPy.

Architecture: 3×3 convolution (padding 1) to 32 channels, ReLU, 2×2 max-pool;
the same to 64 channels; flatten (channel-major); dense to 128, ReLU; dense
to 10 classes. Weights and biases start uniform in ±1/sqrt(fan_in).
Convolutions run as one matrix product over patches. The model runs
inside Spark tasks on Arrow batches; rows are processed in chunks to bound
the activation memory, and every chunk uses the memory of the one before:
asking the system for it anew took longer than the computing.
"""

from __future__ import annotations

import math
import threading

import numpy as np

from reelkit.models.softmax import cross_entropy

#: Rows that go through the layers together. Their activations fit a core's cache.
CHUNK = 16

_kept = threading.local()


def _room(name: str, shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """An array in memory that this thread keeps under ``name`` and uses again the
    next time. It holds whatever was left there."""
    rooms, key, size = vars(_kept), f"{name} {np.dtype(dtype)}", math.prod(shape)
    if key not in rooms or rooms[key].size < size:
        rooms[key] = np.empty(size, dtype)
    return rooms[key][:size].reshape(shape)


def _padded(name: str, x: np.ndarray) -> np.ndarray:
    """The images ``x`` (n, H, W, ...) with a border of zeros."""
    n, h, w, *rest = x.shape
    padded = _room(name, (n, h + 2, w + 2, *rest), x.dtype)
    padded[:, ::h + 1] = 0
    padded[:, :, ::w + 1] = 0
    padded[:, 1:-1, 1:-1] = x
    return padded


def _patches(x: np.ndarray) -> np.ndarray:
    """(n, H, W, C) -> (n·H·W, 9·C) patches of a 3×3, padding-1 convolution."""
    n, h, w, c = x.shape
    padded = _padded("padded", x)
    cols = _room("patches", (n, h, w, 3, 3 * c), x.dtype)
    # The three neighbours in a row of the image lie next to each other.
    rows = np.lib.stride_tricks.as_strided(padded, (n, h + 2, w, 3 * c), padded.strides)
    for i in range(3):
        cols[:, :, :, i] = rows[:, i:i + h]
    return cols.reshape(n * h * w, 9 * c)


def _pixel_patches(x: np.ndarray) -> np.ndarray:
    """(n, H, W) -> (10, n·H·W): the patches of one channel, and ones for the bias."""
    n, h, w = x.shape
    padded = _padded("padded pixels", x)
    cols = _room("pixel patches", (10, n, h, w), x.dtype)
    cols[9] = 1
    for i in range(3):
        for j in range(3):
            cols[3 * i + j] = padded[:, i:i + h, j:j + w]
    return cols.reshape(10, -1)


def _matrix(weight: np.ndarray) -> np.ndarray:
    """Weights (out, in, 3, 3) as (9·in, out), in the order of ``_patches``."""
    return weight.transpose(2, 3, 1, 0).reshape(-1, len(weight))


def _weights(matrix: np.ndarray) -> np.ndarray:
    """The reverse of ``_matrix``."""
    return matrix.reshape(3, 3, -1, matrix.shape[1]).transpose(3, 2, 0, 1)


def _conv_input_back(dout, weight):
    n, h, w, out = dout.shape
    padded = _room("input gradient", (n, h + 2, w + 2, weight.shape[1]), dout.dtype)
    padded[:] = 0
    rows, part = dout.reshape(-1, out), _room("its part", (n * h * w, weight.shape[1]), dout.dtype)
    for i in range(3):
        for j in range(3):
            np.matmul(rows, weight[:, :, i, j], out=part)
            padded[:, i:i + h, j:j + w] += part.reshape(n, h, w, -1)
    return padded[:, 1:-1, 1:-1]


def _pool(x):
    """The largest value of each 2×2 square."""
    n, h, *rest = x.shape
    rows = np.maximum(x[:, ::2], x[:, 1::2], out=_room("pooled rows", (n, h // 2, *rest), x.dtype))
    return np.maximum(rows[:, :, ::2], rows[:, :, 1::2])


def _pool_back(dout, x, pooled):
    """Each square's gradient goes to its first largest value."""
    d, left = _room("unpooled", x.shape, x.dtype), dout
    for i, j in ((0, 0), (0, 1), (1, 0)):
        here = left * (x[:, i::2, j::2] == pooled)
        d[:, i::2, j::2] = here
        left = left - here
    d[:, 1::2, 1::2] = left
    return d


class ConvNet:
    """Parameters are exchanged as one flat float64 vector (``get_flat``/``set_flat``)
    and used in the precision ``dtype``."""

    def __init__(self, side: int = 28, classes: int = 10, seed: int = 0,
                 channels: tuple[int, int] = (32, 64), hidden: int = 128,
                 dtype: type = np.float32):
        if side % 4:
            raise ValueError("image side must be a multiple of 4")
        self.side, self.dtype = side, dtype
        c1, c2 = channels
        flat = c2 * (side // 4) ** 2
        self.shapes = [(c1, 1, 3, 3), (c1,), (c2, c1, 3, 3), (c2,),
                       (hidden, flat), (hidden,), (classes, hidden), (classes,)]
        fan_in = [9, 9, c1 * 9, c1 * 9, flat, flat, hidden, hidden]
        rng = np.random.default_rng(seed)
        self.params = [(rng.uniform(-1, 1, s) / np.sqrt(f)).astype(dtype)
                       for s, f in zip(self.shapes, fan_in)]

    def size(self) -> int:
        return sum(p.size for p in self.params)

    def get_flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params]).astype(np.float64)

    def set_flat(self, flat: np.ndarray) -> None:
        out, at = [], 0
        for s in self.shapes:
            k = int(np.prod(s))
            out.append(np.asarray(flat[at:at + k], dtype=self.dtype).reshape(s))
            at += k
        self.params = out

    def _forward(self, x):
        w1, b1, w2, b2, w3, b3, w4, b4 = self.params
        x = x.reshape(-1, self.side, self.side)
        cols1 = _pixel_patches(x)
        z1 = np.matmul(cols1.T, np.vstack([_matrix(w1), b1]),
                       out=_room("first layer", (x.size, len(b1)), self.dtype)).reshape(*x.shape, -1)
        # The largest value of a square is the same before and after bias and ReLU.
        m1 = _pool(z1)
        p1 = np.maximum(m1, 0)
        cols2 = _patches(p1)
        z2 = np.matmul(cols2, _matrix(w2),
                       out=_room("second layer", (len(cols2), len(b2)), self.dtype)
                       ).reshape(*p1.shape[:3], -1)
        m2 = _pool(z2)
        p2 = np.maximum(m2 + b2, 0)
        f = p2.transpose(0, 3, 1, 2).reshape(len(x), -1)
        a3 = np.maximum(f @ w3.T + b3, 0)
        return a3 @ w4.T + b4, (z1, cols1, m1, cols2, z2, m2, p2, f, a3)

    def logits(self, x: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
        x = np.asarray(x, dtype=self.dtype)
        return np.concatenate([self._forward(x[i:i + chunk])[0]
                               for i in range(0, len(x), chunk)] or [np.zeros((0, 10))])

    def loss_and_grad(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean cross-entropy of the rows and its flat gradient (backprop)."""
        x = np.asarray(x, dtype=self.dtype)
        parts = [self._back(x[i:i + CHUNK], labels[i:i + CHUNK], len(x))
                 for i in range(0, len(x), CHUNK)]
        losses, convolutions, dense = zip(*parts)
        g1, g2, gb2 = (sum(g) for g in zip(*convolutions))
        f, a3, d3, d4 = (np.concatenate(rows) for rows in zip(*dense))
        grads = [_weights(g1[:-1]), g1[-1], _weights(g2), gb2,
                 d3.T @ f, d3.sum(axis=0), d4.T @ a3, d4.sum(axis=0)]
        return sum(losses), np.concatenate([g.ravel() for g in grads]).astype(np.float64)

    def _back(self, x, labels, total):
        """What some of a batch's ``total`` rows add to its loss and to the gradients of
        the convolutions, and the dense layers' inputs and output gradients."""
        _, _, w2, _, w3, _, w4, _ = self.params
        logits, (z1, cols1, m1, cols2, z2, m2, p2, f, a3) = self._forward(x)
        loss, d4 = cross_entropy(logits, labels)
        share = len(x) / total
        d4 = (d4 * share).astype(self.dtype)
        d3 = (d4 @ w4) * (a3 > 0)
        n, h, w, c = p2.shape
        d = np.ascontiguousarray((d3 @ w3).reshape(n, c, h, w).transpose(0, 2, 3, 1)) * (p2 > 0)
        gb2 = d.sum(axis=(0, 1, 2))
        d = _pool_back(d, z2, m2)
        g2 = cols2.T @ d.reshape(-1, c)
        d = _pool_back(_conv_input_back(d, w2) * (m1 > 0), z1, m1)
        g1 = cols1 @ d.reshape(-1, d.shape[-1])
        return loss * share, (g1, g2, gb2), (f, a3, d3, d4)
