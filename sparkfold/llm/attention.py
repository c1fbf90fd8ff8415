"""A small causal self-attention model over token codes, in NumPy.

Codes are numbered by how often they occur. The next code is predicted in two
steps, first its class and then its place in the class, so that the cost per
token grows with the square root of the vocabulary. Codes are dealt to classes
in turn: code ``c`` is place ``c // classes`` of class ``c % classes``.
"""

from __future__ import annotations

import numpy as np

#: Numbers that stand for one token, and those that predict the next.
WIDTH = 24

#: Tokens that attend to each other.
WINDOW = 32

#: Windows whose arrays fit a core's cache.
TOGETHER = 64

#: Bound of the weights that lead to the choices: their exponentials stay finite.
_LARGEST = 2.0

_RATE, _SMALL = 0.02, 1e-8

#: Weights that are changed at a time, so that their arrays fit the cache.
_PART = 1 << 14

#: Bounds of how much tokens attend to each other; never to later ones.
_MOST = np.where(np.tri(WINDOW, dtype=bool), 60, -np.inf).astype(np.float32)


class Attention:
    """The model's weights are views of one flat array, ``weights``."""

    def __init__(self, codes: int, weights: np.ndarray | None = None):
        self.codes = codes
        self.classes = classes = int(np.ceil(np.sqrt(codes)))
        places = -(-codes // classes)
        shapes = {"tokens": (codes, WIDTH), "positions": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "out": (WIDTH, WIDTH), "inner": (WIDTH, WIDTH), "inner_bias": (WIDTH,),
                  "class_": (WIDTH, classes), "class_bias": (classes,), "place": (classes, WIDTH, places), "place_bias": (classes, places)}
        ends = np.cumsum([int(np.prod(s)) for s in shapes.values()])
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        self._views = {n: (slice(e - int(np.prod(s)), e), s) for (n, s), e in zip(shapes.items(), ends)}
        for name, view in self.parts(self.weights).items():
            setattr(self, name, view)
        self._tables = None
        self._absent = np.where(np.arange(places) * classes + np.arange(classes)[:, None] < codes, 0, -80).astype(np.float32)

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The named arrays within a flat one."""
        return {name: flat[at].reshape(shape) for name, (at, shape) in self._views.items()}

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int) -> Attention:
        """An untrained model that predicts each code by its count."""
        model, random = cls(len(counts)), np.random.default_rng(seed)
        for name in ("tokens", "positions", "query", "key", "value", "out", "inner"):
            view = getattr(model, name)
            view[...] = random.normal(0, 1 if name == "tokens" else 0.1 if name == "positions" else WIDTH ** -0.5, view.shape)
        shares = np.zeros(model.place_bias.size)
        shares[:len(counts)] = (counts + 1) / (counts + 1).sum()
        shares = shares.reshape(-1, model.classes).T
        model.class_bias[...] = np.log(shares.sum(1))
        model.place_bias[...] = np.log(np.maximum(shares / shares.sum(1, keepdims=True), 1e-30))
        return model

    def _joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights between two tokens that tell how much the later attends
        to the earlier, and those between what it takes and what it predicts from."""
        return self.query @ self.key.T * self.weights.dtype.type(WIDTH ** -0.5), self.value @ (self.out @ self.inner)

    def _layers(self) -> np.ndarray:
        """For each class, the weights of both choices, one row for each thing to
        choose; the last column holds their biases."""
        both = np.empty((self.classes, self.classes + self.place.shape[2], WIDTH + 1), self.weights.dtype)
        both[:, :self.classes, :-1], both[:, :self.classes, -1] = self.class_.T, self.class_bias
        both[:, self.classes:, :-1], both[:, self.classes:, -1] = self.place.transpose(0, 2, 1), self.place_bias + self._absent
        return both

    def _choices(self, z: np.ndarray, wanted: np.ndarray, layers: np.ndarray, logs: np.ndarray):
        """Both choices that lead to the wanted codes, one class at a time.
        ``z`` and ``wanted`` are in the order of their classes. Yields the class,
        its rows, where each row's place stands among all scores, the exponentials
        of these (one column for each row) and their sums for either choice. At
        the end ``logs`` holds the log probabilities."""
        cuts = np.searchsorted(wanted % self.classes, np.arange(self.classes + 1)).tolist()
        places = self.classes + wanted // self.classes
        sides = np.zeros((2, layers.shape[1]), z.dtype)
        sides[0, :self.classes] = sides[1, self.classes:] = 1
        numbers, sums = np.arange(len(wanted)), np.empty((2, len(wanted)), z.dtype)
        for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                scores = layers[c] @ z[a:b].T
                place = places[a:b] * (b - a)
                place += numbers[:b - a]
                np.add(scores[c], scores.ravel().take(place), out=logs[a:b])
                np.exp(scores, out=scores)
                totals = np.matmul(sides, scores, out=sums[:, a:b])
                yield c, slice(a, b), place, scores, totals
        logs -= np.log(sums[0] * sums[1])

    def _by_class(self, wanted: np.ndarray) -> np.ndarray:
        return np.argsort((wanted % self.classes).astype(np.int16), kind="stable")

    def score(self, codes: np.ndarray, wanted: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Natural log probabilities of the codes ``wanted`` after each of
        ``codes`` (windows by tokens), where ``use`` holds. The weights must
        not change between calls."""
        if self._tables is None:
            self._tables = self._joined(), self._layers()
        joined, layers = self._tables
        z = np.concatenate([self._attend(joined, codes[at:at + TOGETHER])[-1][use[at:at + TOGETHER]] for at in range(0, len(codes), TOGETHER)])
        wanted = wanted[use].astype(np.int64)
        order = self._by_class(wanted)
        logs, scores = np.empty(len(wanted), z.dtype), np.empty(len(wanted))
        for _ in self._choices(z.take(order, 0), wanted.take(order), layers, logs):
            pass
        scores[order] = logs
        return scores

    def gradient(self, codes: np.ndarray, wanted: np.ndarray, use: np.ndarray) -> tuple[float, np.ndarray]:
        """The mean loss per token and its gradient, shaped like ``weights``."""
        flat = np.zeros_like(self.weights)
        g, joined, layers = self.parts(flat), self._joined(), self._layers()
        blocks = [self._attend(joined, codes[at:at + TOGETHER]) for at in range(0, len(codes), TOGETHER)]

        at = np.flatnonzero(use)
        chosen = wanted.ravel()[at]
        by_class = self._by_class(chosen)
        at, chosen = at[by_class], chosen[by_class]
        used = np.concatenate([_flat(b[-1]) for b in blocks]).take(at, 0)
        dz, logs, n = np.zeros((len(at) + 1, WIDTH), flat.dtype), np.empty(len(at), flat.dtype), max(1, len(at))
        for c, here, place, d, totals in self._choices(used, chosen, layers, logs):
            totals = 1 / (totals * n)
            d[:self.classes] *= totals[0]
            d[self.classes:] *= totals[1]
            d[c] -= 1 / n
            d.ravel()[place] -= 1 / n
            both = (d @ used[here]).T
            g["class_"] += both[:-1, :self.classes]
            g["class_bias"] += both[-1, :self.classes]
            g["place"][c], g["place_bias"][c] = both[:-1, self.classes:], both[-1, self.classes:]
            np.matmul(d.T, layers[c, :, :-1], out=dz[here])
        rows = np.full(codes.size, len(at))
        rows[at] = np.arange(len(at))
        dz = dz.take(rows.reshape(codes.shape), 0)

        d_seen, d_taken = np.zeros_like(self.query), np.zeros_like(self.query)
        d = np.concatenate([self._attended(joined, block, dz[i * TOGETHER:(i + 1) * TOGETHER], g, d_seen, d_taken) for i, block in enumerate(blocks)])
        g["positions"][:codes.shape[1]] = d.sum(0)
        numbers = codes.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        g["tokens"][...] = np.bincount(numbers.ravel(), d.ravel(), self.tokens.size).reshape(-1, WIDTH)
        d_seen *= flat.dtype.type(WIDTH ** -0.5)
        g["query"][...], g["key"][...] = d_seen @ self.key, d_seen.T @ self.query
        later = self.value.T @ d_taken
        g["value"][...], g["out"][...] = d_taken @ (self.out @ self.inner).T, later @ self.inner.T
        g["inner"] += self.out.T @ later
        return -logs.sum(dtype=float) / n, flat

    def _attend(self, joined: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Some windows' tokens as numbers, the same with tokens across, what they
        ask of earlier tokens, the exponentials of how much they attend to each
        other and their sums, what they took from earlier tokens, and what they
        predict from with a last column of ones. Exponents count as 60 at most,
        so the sums stay finite."""
        length = codes.shape[1]
        x = self.tokens.take(codes, 0)
        x += self.positions[:length]
        asked = _times(x, joined[0])
        across = np.ascontiguousarray(x.transpose(0, 2, 1))
        seen = asked @ across
        np.minimum(seen, _MOST[:length, :length], out=seen)
        np.exp(seen, out=seen)
        sums = _times(seen, np.ones((length, 1), x.dtype))
        sums += x.dtype.type(1e-30)
        met = seen @ x
        met /= sums
        own = _times(met, joined[1])
        own += _times(x, self.inner)
        own += self.inner_bias
        z = np.ones((*codes.shape, WIDTH + 1), x.dtype)
        np.tanh(own, out=z[:, :, :-1])
        return x, across, asked, seen, sums, met, z

    def _attended(self, joined: tuple[np.ndarray, np.ndarray], block: tuple[np.ndarray, ...], dz: np.ndarray, g: dict[str, np.ndarray],
                  d_seen: np.ndarray, d_taken: np.ndarray) -> np.ndarray:
        """The gradient of some windows' tokens, given that of ``z``. Adds those
        of the weights to ``g`` and, for the joined ones, to the last two."""
        x, across, asked, seen, sums, met, z = block
        own = np.square(z[:, :, :-1])
        np.subtract(1, own, out=own)
        own *= dz
        g["inner"] += _flat(x).T @ _flat(own)
        g["inner_bias"] += _flat(own).sum(0)
        d_taken += _flat(met).T @ _flat(own)
        dx, taken = _times(own, self.inner.T), _times(own, joined[1].T)
        taken /= sums
        dx += seen.transpose(0, 2, 1) @ taken
        d = taken @ across
        d -= np.einsum("btd,btd->bt", taken, met)[:, :, None]
        d *= seen
        dx += d.transpose(0, 2, 1) @ asked
        asked = d @ x
        d_seen += _flat(x).T @ _flat(asked)
        dx += _times(asked, joined[0].T)
        return dx


def _flat(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, rows.shape[-1])


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights`` as one product over all windows."""
    return (_flat(rows) @ weights).reshape(*rows.shape[:-1], weights.shape[1])


class Trainer:
    """Adam steps on a model's weights."""

    def __init__(self, model: Attention):
        self.model, self.steps = model, 0
        self.mean, self.square = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def step(self, codes: np.ndarray, wanted: np.ndarray, use: np.ndarray, rate: float = 1.0) -> float:
        """One step on a batch of windows; ``rate`` scales its size."""
        loss, g = self.model.gradient(codes, wanted, use)
        self.steps += 1
        size = np.float32(_RATE * rate * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps))
        for at in range(0, len(g), _PART):
            part = slice(at, at + _PART)
            mean, square = self.mean[part], self.square[part]
            mean += 0.1 * (g[part] - mean)
            square += 0.01 * (g[part] * g[part] - square)
            self.model.weights[part] -= size * mean / (np.sqrt(square) + _SMALL)
        for weights in (self.model.class_, self.model.place):
            np.clip(weights, -_LARGEST, _LARGEST, out=weights)
        return loss
