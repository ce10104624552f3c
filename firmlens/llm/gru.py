"""A small bidirectional gated recurrent network with attention, in numpy.

Inputs are windows of word numbers.  A word's vector is the sum of embeddings
of its own hash and of its hashed character n-grams, so a word never seen is
still known by its parts.
"""

from __future__ import annotations

import numpy as np

PAD = -1
BUCKETS = 1 << 15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def word_grams(words: list[str], part: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word, one after the other, and where each
    word's begin: byte n-grams of 3 to 5 with the word's ends, and the word.
    ``part`` words at a time bound the memory this takes."""
    found, starts, size = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for i in range(0, len(words), part):
        grams, begins = _part_grams(words[i : i + part])
        found.append(grams.astype(np.int32))
        starts.append(begins + size)
        size += len(grams)
    return np.concatenate(found), np.concatenate(starts)


def _part_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [b"\x02" + w.strip().encode() + b"\x03" for w in words]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    data = _LOWER[np.frombuffer(b"".join(raw), np.uint8)]
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)] += 0x20  # capital letters of Latin-1
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(data))  # bytes to the word's end
    owner = np.repeat(np.arange(len(words)), lengths)
    found, owners = [], []
    code = data.astype(np.uint64)
    for n in range(2, 6):
        code = code[:-1] * np.uint64(0x100000001B3) + data[n - 1 :]
        if n > 2:
            fits = left[: len(code)] >= n
            found.append(_bucket(code[fits] + np.uint64(n)))
            owners.append(owner[: len(code)][fits])
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    whole = np.add.reduceat(data * powers[left - 1], ends - lengths) if len(data) else np.zeros(0, np.uint64)
    found.append(_bucket(whole) + BUCKETS)
    owners.append(np.arange(len(words)))
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(words))
    return np.concatenate(found)[order], np.cumsum(counts) - counts


def _bucket(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (codes >> np.uint64(49)).astype(np.int64)


def _sum_rows(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that belong to each of ``size`` places."""
    return np.stack([np.bincount(at, column, size) for column in rows.T], axis=1).astype(rows.dtype)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class AttentionGru:
    """Scores windows; ``fit_batch`` takes one step of Adam on them."""

    def __init__(self, size: int = 12, hidden: int = 8, seed: int = 1, rate: float = 0.01):
        r = np.random.default_rng(seed)
        draw = lambda *shape, s: (r.standard_normal(shape) * s).astype(np.float32)
        self.hidden, self.rate, self.steps = hidden, rate, 0
        self.p = {"E": draw(2 * BUCKETS, size, s=0.05), "v": draw(2 * hidden, s=0.3), "w": draw(2 * hidden, s=0.3), "b": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"W{d}": draw(size, 3 * hidden, s=size**-0.5), f"B{d}": np.zeros(3 * hidden, np.float32), f"U{d}": draw(hidden, 3 * hidden, s=hidden**-0.5)}
        self.moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in self.p.items()}

    def word_vectors(self, grams: np.ndarray, starts: np.ndarray, part: int = 20_000) -> np.ndarray:
        found = [np.zeros((0, self.p["E"].shape[1]), self.p["E"].dtype)]
        for i in range(0, len(starts), part):
            begin, end = starts[i], starts[i + part] if i + part < len(starts) else len(grams)
            found.append(np.add.reduceat(self.p["E"][grams[begin:end]], starts[i : i + part] - begin))
        return np.concatenate(found)

    def gates(self, vectors: np.ndarray, d: str) -> np.ndarray:
        """What each word adds to the gates; the row for ``PAD``, the last,
        keeps the update gate shut, so the state passes through."""
        pad = np.zeros((1, 3 * self.hidden), np.float32)
        pad[:, : self.hidden] = -40
        return np.vstack([vectors @ self.p[f"W{d}"] + self.p[f"B{d}"], pad])

    def _states(self, gates: np.ndarray, windows: np.ndarray, d: str, tape: list | None = None) -> np.ndarray:
        n, length, k = len(windows), windows.shape[1], self.hidden
        u, h = self.p[f"U{d}"], np.zeros((n, self.hidden), np.float32)
        states = np.empty((length, n, k), np.float32)
        for t in range(length) if d == "f" else range(length - 1, -1, -1):
            x = gates[windows[:, t]]
            zr = _sigmoid(x[:, : 2 * k] + h @ u[:, : 2 * k])
            z, r = zr[:, :k], zr[:, k:]
            c = np.tanh(x[:, 2 * k :] + (r * h) @ u[:, 2 * k :])
            if tape is not None:
                tape.append((t, h, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def _pool(self, windows: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit, attention and pooled state of each window."""
        weight = states @ self.p["v"]
        weight[windows.T == PAD] = -1e4
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, states)
        return pooled @ self.p["w"] + self.p["b"], weight, pooled

    def logits(self, vectors: np.ndarray, windows: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Logit of each window, computed in place on arrays that fit the cache."""
        k, tables = self.hidden, {}
        for d in "fb":
            gates = self.gates(vectors, d)
            # sigmoid(x) is (1 + tanh(x / 2)) / 2: the halves are put into the weights
            tables[d] = (gates[:, : 2 * k] * 0.5, gates[:, 2 * k :].copy(), self.p[f"U{d}"][:, : 2 * k] * 0.5, self.p[f"U{d}"][:, 2 * k :] * 0.5)
        found = [np.zeros(0, np.float32)]
        for i in range(0, len(windows), batch):
            part = windows[i : i + batch]
            at = np.ascontiguousarray(np.where(part == PAD, len(vectors), part).T)
            states = np.empty((len(at), len(part), 2 * k), np.float32)
            for j, (to_zr, to_c, u_zr, u_c) in enumerate(tables.values()):
                h = np.zeros((len(part), k), np.float32)
                for t in range(len(at)) if j == 0 else range(len(at) - 1, -1, -1):
                    zr = h @ u_zr
                    zr += to_zr.take(at[t], axis=0)
                    np.tanh(zr, out=zr)
                    zr += 1
                    c = (zr[:, k:] * h) @ u_c
                    c += to_c.take(at[t], axis=0)
                    np.tanh(c, out=c)
                    c -= h
                    c *= zr[:, :k]
                    c *= 0.5
                    h += c
                    states[t, :, j * k : (j + 1) * k] = h
            found.append(self._pool(part, states)[0])
        return np.concatenate(found)

    def gradients(self, grams: np.ndarray, starts: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of the windows, and its gradient."""
        k, n, vectors, tapes = self.hidden, len(windows), self.word_vectors(grams, starts), {"f": [], "b": []}
        states = np.concatenate([self._states(self.gates(vectors, d), windows, d, tapes[d]) for d in "fb"], axis=2)
        logits, weight, pooled = self._pool(windows, states)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        error = ((_sigmoid(logits) - labels) / n).astype(np.float32)
        g = {"w": error @ pooled, "b": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["w"]
        along = np.einsum("nk,tnk->tn", to_pooled, states)
        to_weight = weight * (along - (weight * along).sum(0))
        g["v"] = np.einsum("tn,tnk->k", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["v"]
        to_vectors = np.zeros_like(vectors)
        flat = windows.ravel()
        real = flat != PAD
        for i, d in enumerate("fb"):
            u, back = self.p[f"U{d}"], np.zeros((n, k), np.float32)
            to_gates, to_u = np.zeros((n, windows.shape[1], 3 * k), np.float32), np.zeros_like(u)
            for t, h, z, r, c in reversed(tapes[d]):
                back = back + to_states[t, :, i * k : (i + 1) * k]
                to_c = back * z * (1 - c * c)
                to_rh = to_c @ u[:, 2 * k :].T
                to_zr = np.concatenate([back * (c - h) * z * (1 - z), to_rh * h * r * (1 - r)], axis=1)
                to_u[:, : 2 * k] += h.T @ to_zr
                to_u[:, 2 * k :] += (r * h).T @ to_c
                to_gates[:, t] = np.concatenate([to_zr, to_c], axis=1)
                back = back * (1 - z) + to_rh * r + to_zr @ u[:, : 2 * k].T
            rows = to_gates.reshape(-1, 3 * k)[real]
            g[f"U{d}"], g[f"B{d}"], g[f"W{d}"] = to_u, rows.sum(0), vectors[flat[real]].T @ rows
            to_vectors += _sum_rows(rows @ self.p[f"W{d}"].T, flat[real], len(vectors))
        counts = np.diff(np.append(starts, len(grams)))
        g["E"] = _sum_rows(np.repeat(to_vectors, counts, axis=0), grams, len(self.p["E"]))
        return loss, g

    def fit_batch(self, grams: np.ndarray, starts: np.ndarray, windows: np.ndarray, labels: np.ndarray, decay: float = 1e-4) -> float:
        loss, g = self.gradients(grams, starts, windows, labels)
        self.steps += 1
        for name, x in self.p.items():
            first, second = self.moments[name]
            rows = np.flatnonzero(g[name].any(1)) if name == "E" else slice(None)
            step = g[name][rows] + decay * x[rows]
            first[rows] = 0.9 * first[rows] + 0.1 * step
            second[rows] = 0.999 * second[rows] + 0.001 * step * step
            x[rows] -= self.rate * (first[rows] / (1 - 0.9**self.steps)) / (np.sqrt(second[rows] / (1 - 0.999**self.steps)) + 1e-6)
        return loss
