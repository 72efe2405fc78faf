"""Two-layer ReLU LSTM regressor in NumPy: forward pass, backpropagation and Adam.

Layout (Keras conventions): for each LSTM layer, ``kernel`` (inputs x 4u),
``recurrent_kernel`` (u x 4u) and ``bias`` (4u), with gate blocks in the
order i, f, g, o. Per step::

    z = x_t W + h U + b
    c = sigmoid(z_f) * c + sigmoid(z_i) * relu(z_g)
    h = sigmoid(z_o) * relu(c)

The first layer returns every step to the second; the second layer's last
``h`` feeds a dense output of one unit. State starts at zero per sample.
"""

from __future__ import annotations

import math

import numpy as np

UNITS = 50
N_FEATURES = 3
TENSORS = [
    "lstm_1/kernel", "lstm_1/recurrent_kernel", "lstm_1/bias",
    "lstm_2/kernel", "lstm_2/recurrent_kernel", "lstm_2/bias",
    "dense/kernel", "dense/bias",
]


def shapes(n_features: int = N_FEATURES, units: int = UNITS) -> dict[str, tuple[int, ...]]:
    g = 4 * units
    return {
        "lstm_1/kernel": (n_features, g), "lstm_1/recurrent_kernel": (units, g), "lstm_1/bias": (g,),
        "lstm_2/kernel": (units, g), "lstm_2/recurrent_kernel": (units, g), "lstm_2/bias": (g,),
        "dense/kernel": (units, 1), "dense/bias": (1,),
    }


def init_params(seed: int = 0, n_features: int = N_FEATURES, units: int = UNITS) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, orthogonal recurrent kernels, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)
    p = {}

    def glorot(shape):
        lim = math.sqrt(6.0 / (shape[0] + shape[1]))
        return rng.uniform(-lim, lim, size=shape)

    def orthogonal(rows, cols):
        a = rng.normal(size=(max(rows, cols), min(rows, cols)))
        q, r = np.linalg.qr(a)
        q = q * np.sign(np.diag(r))
        return q if rows >= cols else q.T

    for layer, n_in in (("lstm_1", n_features), ("lstm_2", units)):
        p[f"{layer}/kernel"] = glorot((n_in, 4 * units))
        p[f"{layer}/recurrent_kernel"] = orthogonal(units, 4 * units)
        b = np.zeros(4 * units)
        b[units:2 * units] = 1.0
        p[f"{layer}/bias"] = b
    p["dense/kernel"] = glorot((units, 1))
    p["dense/bias"] = np.zeros(1)
    return p


def limit_blas_threads(n: int = 1) -> bool:
    """Cap the BLAS thread pool of this process; Spark already runs one task per core.

    Small matrix products are slower with many threads, and several Python
    workers each starting a full pool oversubscribe the cores.
    """
    import ctypes

    names = ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads", "MKL_Set_Num_Threads")
    try:
        with open("/proc/self/maps") as fh:
            libs = {ln.split()[-1] for ln in fh if "blas" in ln.lower() and ln.split()[-1].startswith("/")}
    except OSError:
        libs = set()
    done = False
    for lib in libs:
        try:
            handle = ctypes.CDLL(lib)
        except OSError:
            continue
        for name in names:
            fn = getattr(handle, name, None)
            if fn is not None:
                fn(ctypes.c_int(n))
                done = True
                break
    return done


def pack(params: dict) -> np.ndarray:
    """All weights as one vector, laid out for ``forward`` and ``Gradient``.

    Each layer is a matrix with a row per gate unit, in blocks o, i, f, g so that the sigmoid gates lie together.
    Its columns are (inputs, 1, own h) for the first layer and (1, first layer's h, own h) for the second.
    """
    u = params["lstm_1/recurrent_kernel"].shape[0]
    gates = np.r_[3 * u:4 * u, 0:3 * u]
    first = np.vstack([params[f"lstm_1/{k}"] for k in ("kernel", "bias", "recurrent_kernel")])
    second = np.vstack([params[f"lstm_2/{k}"] for k in ("bias", "kernel", "recurrent_kernel")])
    return np.concatenate([first[:, gates].T.ravel(), second[:, gates].T.ravel(), params["dense/bias"],
                           params["dense/kernel"].ravel()])


def unpack(vec: np.ndarray, shape_map: dict) -> dict:
    """The tensors that ``pack`` turned into ``vec``."""
    place = pack(unflatten(np.arange(len(vec)), shape_map)).astype(int)
    flat = np.empty(len(vec))
    flat[place] = vec
    return unflatten(flat, shape_map)


def _matrices(w: np.ndarray, d: int, u: int):
    """Views of packed weights (..., n): the two layers' matrices and the dense layer, its bias first."""
    a, b = 4 * u * (d + 1 + u), 4 * u * (d + 2 + 3 * u)
    lead = w.shape[:-1]
    return w[..., :a].reshape(*lead, 4 * u, -1), w[..., a:b].reshape(*lead, 4 * u, -1), w[..., b:]


def _step(z, before, c, h, spare, u):
    """One step of a layer: ``z`` becomes the gates o, i, f, g; ``before`` is the last cell state, ``c`` the new one."""
    s, g = z[..., :3 * u, :], z[..., 3 * u:, :]
    np.negative(s, out=s)
    np.exp(s, out=s)
    s += 1
    np.reciprocal(s, out=s)
    np.maximum(g, 0, out=g)
    np.multiply(z[..., u:2 * u, :], g, out=spare)
    np.multiply(before, z[..., 2 * u:3 * u, :], out=c)
    c += spare
    np.maximum(c, 0, out=h)
    h *= z[..., :u, :]


def _advance(z, c, h, u):
    """One step of a layer, keeping only its state: ``z`` holds its gates o, i, f, with their signs turned, and g."""
    s, g = z[:3 * u], z[3 * u:]
    np.exp(s, out=s)
    s += 1
    np.maximum(g, 0, out=g)
    g /= s[u:2 * u]
    c /= s[2 * u:]
    c += g
    np.maximum(c, 0, out=h)
    h /= s[:u]


def forward(params: dict, x: np.ndarray, block: int = 256) -> np.ndarray:
    """Predictions for windows ``x`` of shape (n, steps, features), in cache-sized blocks."""
    steps, d = x.shape[1:]
    u = params["lstm_1/recurrent_kernel"].shape[0]
    first, second, dense = _matrices(pack(params), d, u)
    for layer in (first, second):
        np.negative(layer[:3 * u], out=layer[:3 * u])
    out = np.empty(len(x))
    for start in range(0, len(x), block):
        xt = x[start:start + block].transpose(1, 2, 0)
        n = xt.shape[2]
        rows = np.zeros((d + 1 + 2 * u, n))  # inputs, 1, h of the first layer, h of the second
        rows[d] = 1
        h1, h2 = rows[d + 1:d + 1 + u], rows[d + 1 + u:]
        z, c1, c2 = np.empty((4 * u, n)), np.zeros((u, n)), np.zeros((u, n))
        with np.errstate(over="ignore"):
            for t in range(steps):
                own = u if t else 0  # a layer's own h is 0 at first
                rows[:d] = xt[t]
                _advance(np.matmul(first[:, :d + 1 + own], rows[:d + 1 + own], out=z), c1, h1, u)
                _advance(np.matmul(second[:, :1 + u + own], rows[d:d + 1 + u + own], out=z), c2, h2, u)
        out[start:start + block] = dense[1:] @ h2 + dense[0]
    return out


class Gradient:
    """Loss and gradient of ``models`` models of one shape, each over its own batch of ``n`` windows.

    A batch of a few windows leaves NumPy mostly busy with calls, so models are computed side by side; none
    sees another's weights or windows. Arrays are kept between calls, with steps first and windows last.
    """

    def __init__(self, models: int, n: int, steps: int, d: int, u: int, dtype=np.float64):
        def array(*shape):
            return np.zeros(shape, dtype)

        self.size = models, n, steps, d, u
        self.in1, self.in2 = array(steps + 1, models, d + 1 + u, n), array(steps + 1, models, 1 + 2 * u, n)
        self.in1[:, :, d] = 1
        self.in2[:, :, 0] = 1
        self.z1, self.z2, self.dz = (array(steps, models, 4 * u, n) for _ in range(3))
        self.c1, self.c2 = array(steps + 1, models, u, n), array(steps + 1, models, u, n)
        self.live, self.dh1 = array(steps, models, u, n), array(steps, models, u, n)
        self.spare, self.dc, self.back1 = (array(models, u, n) for _ in range(3))
        self.back2 = array(models, 2 * u, n)
        self.dz_rows = array(models, 4 * u, steps, n)
        self.rows1, self.rows2 = array(models, steps, n, d + 1 + u), array(models, steps, n, 1 + 2 * u)

    def __call__(self, w, x, y, grad):
        """Each model's mean squared error; ``grad`` gets its gradient. Shapes: w and grad (models, weights),
        x (steps, models, features, n), y (models, n)."""
        models, n, steps, d, u = self.size
        (a1, a2, dense), (g1, g2, g_dense) = _matrices(w, d, u), _matrices(grad, d, u)
        in1, in2 = self.in1, self.in2
        in1[:steps, :, :d] = x
        for t in range(steps):
            h1 = in2[t, :, 1:1 + u]
            _step(np.matmul(a1, in1[t], out=self.z1[t]), self.c1[t], self.c1[t + 1], h1, self.spare, u)
            in1[t + 1, :, d + 1:] = h1
            _step(np.matmul(a2, in2[t], out=self.z2[t]), self.c2[t], self.c2[t + 1], in2[t + 1, :, 1 + u:], self.spare, u)
        last = in2[steps, :, 1 + u:]
        err = np.matmul(dense[:, None, 1:], last)[:, 0] + dense[:, :1] - y
        d_pred = err * (2.0 / n)
        g_dense[:, 0] = d_pred.sum(axis=1)
        g_dense[:, 1:] = np.matmul(last, d_pred[:, :, None])[:, :, 0]

        def second_layer(t, dz):
            back = np.matmul(a2[:, :, 1:].transpose(0, 2, 1), dz, out=self.back2)
            self.dh1[t] = back[:, :u]
            return back[:, u:]

        def first_layer(t, dz):
            if t == 0:
                return None
            back = np.matmul(a1[:, :, d + 1:].transpose(0, 2, 1), dz, out=self.back1)
            back += self.dh1[t - 1]
            return back

        self._layer(self.z2, self.c2, in2, self.rows2, dense[:, 1:, None] * d_pred[:, None], second_layer, g2)
        self._layer(self.z1, self.c1, in1, self.rows1, self.dh1[-1], first_layer, g1)
        return (err * err).mean(axis=1)

    def _layer(self, z, c, inputs, rows, dh, previous, grad):
        """Backpropagate through a layer from ``dh``, the gradient of its last h; ``previous`` gives that of the h before."""
        models, n, steps, _, u = self.size
        dz, live, dc = self.dz, self.live, self.dc
        o, i, f, g = (z[:, :, k * u:(k + 1) * u] for k in range(4))
        # What each gate's gradient has besides dh or dc is known for all steps at once.
        np.greater(c[1:], 0, out=live, casting="unsafe")
        live *= o
        np.subtract(1, z[:, :, :3 * u], out=dz[:, :, :3 * u])
        dz[:, :, :3 * u] *= z[:, :, :3 * u]
        dz[:, :, :u] *= np.maximum(c[1:], 0)
        dz[:, :, u:2 * u] *= g
        dz[:, :, 2 * u:3 * u] *= c[:-1]
        np.greater(g, 0, out=dz[:, :, 3 * u:], casting="unsafe")
        dz[:, :, 3 * u:] *= i
        dc[:] = 0
        for t in reversed(range(steps)):
            np.multiply(dh, live[t], out=self.spare)
            dc += self.spare
            dz[t, :, :u] *= dh
            of_cell = dz[t, :, u:].reshape(models, 3, u, n)
            of_cell *= dc[:, None]
            dh = previous(t, dz[t])
            dc *= f[t]
        self.dz_rows[:] = dz.transpose(1, 2, 0, 3)
        rows[:] = inputs[:steps].transpose(1, 0, 3, 2)
        np.matmul(self.dz_rows.reshape(models, 4 * u, -1), rows.reshape(models, steps * n, -1), out=grad)


def loss_and_grads(params: dict, x: np.ndarray, y: np.ndarray):
    """Mean squared error over the batch and its gradient for every tensor."""
    w = pack(params)[None]
    grad = np.empty_like(w)
    gradient = Gradient(1, *x.shape, params["lstm_1/recurrent_kernel"].shape[0])
    loss = gradient(w, x.transpose(1, 2, 0)[:, None], y[None], grad)
    return float(loss[0]), unpack(grad[0], {k: np.shape(v) for k, v in params.items()})


def train_side_by_side(w, m, v, t: int, x, y, units: int, epochs: int, batch_size: int = 4, lr: float = 0.001,
                       clip_norm=None):
    """Train models of one shape, each on its own windows in order, as ``train_epoch`` does with ``Adam``.

    ``w``, ``m`` and ``v`` (models, weights) are the packed weights and Adam's moments after ``t`` steps, changed
    in place; x is (models, windows, steps, features), y (models, windows). All have one data type.
    Returns the summed squared error of each model and epoch.
    """
    models, n, steps, d = x.shape
    x = np.ascontiguousarray(x.transpose(2, 0, 3, 1))
    kinds = {size: Gradient(models, size, steps, d, units, w.dtype) for size in {min(batch_size, n), n % batch_size} - {0}}
    grad, spare = np.empty_like(w), np.empty_like(w[0])
    totals = np.zeros((models, epochs))
    smallest = np.finfo(w.dtype).tiny * 1e6
    b1, b2, eps = 0.9, 0.999, 1e-7
    with np.errstate(over="ignore", invalid="ignore"):
        for epoch in range(epochs):
            for s in range(0, n, batch_size):
                yb = y[:, s:s + batch_size]
                totals[:, epoch] += kinds[yb.shape[1]](w, x[..., s:s + batch_size], yb, grad) * yb.shape[1]
                t += 1
                rate = lr * math.sqrt(1 - b2 ** t) / (1 - b1 ** t)
                for wk, mk, vk, g in zip(w, m, v, grad):
                    if clip_norm is not None:
                        norm = math.sqrt(float(g @ g))
                        if norm > clip_norm:
                            g *= clip_norm / norm
                    mk *= b1
                    mk += np.multiply(g, 1 - b1, out=spare)
                    vk *= b2
                    g *= g
                    g *= 1 - b2
                    vk += g
                    np.sqrt(vk, out=g)
                    g += eps
                    np.divide(mk, g, out=spare)
                    spare *= rate
                    wk -= spare
            # Moments of weights that get no gradient shrink until they are subnormal, which slows all arithmetic.
            m[np.abs(m) < smallest] = 0
    return totals


class Adam:
    """Adam with Keras defaults: rate 0.001, betas 0.9 and 0.999, epsilon 1e-7."""

    def __init__(self, params, lr=0.001, beta1=0.9, beta2=0.999, eps=1e-7, m=None, v=None, t=0,
                 clip_norm=None):
        self.lr, self.b1, self.b2, self.eps = lr, beta1, beta2, eps
        self.m = m if m is not None else {k: np.zeros_like(a) for k, a in params.items()}
        self.v = v if v is not None else {k: np.zeros_like(a) for k, a in params.items()}
        self.t = t
        self.clip_norm = clip_norm

    def step(self, params, grads):
        if self.clip_norm is not None:
            norm = math.sqrt(sum(float(np.sum(g * g)) for g in grads.values()))
            if norm > self.clip_norm:
                grads = {k: g * (self.clip_norm / norm) for k, g in grads.items()}
        self.t += 1
        lr_t = self.lr * math.sqrt(1 - self.b2 ** self.t) / (1 - self.b1 ** self.t)
        for k in params:
            g = grads[k]
            self.m[k] = self.b1 * self.m[k] + (1 - self.b1) * g
            self.v[k] = self.b2 * self.v[k] + (1 - self.b2) * g * g
            params[k] = params[k] - lr_t * self.m[k] / (np.sqrt(self.v[k]) + self.eps)


def train_epoch(params, opt: Adam, x, y, batch_size: int = 4):
    """One pass over (x, y) in order, without shuffling; returns the summed squared error."""
    total = 0.0
    for s in range(0, len(y), batch_size):
        xb, yb = x[s:s + batch_size], y[s:s + batch_size]
        loss, grads = loss_and_grads(params, xb, yb)
        total += loss * len(yb)
        opt.step(params, grads)
    return total


def all_finite(params: dict) -> bool:
    return all(bool(np.all(np.isfinite(a))) for a in params.values())


def unflatten(vec: np.ndarray, shape_map: dict, names=TENSORS) -> dict:
    out, i = {}, 0
    for k in names:
        size = int(np.prod(shape_map[k]))
        out[k] = np.asarray(vec[i:i + size], dtype=np.float64).reshape(shape_map[k])
        i += size
    return out
