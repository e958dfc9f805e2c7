"""A character-level bidirectional LSTM with a CRF layer, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Symbols: printable ASCII, line feed, other letters, everything else.
SYMBOLS = 98
FORBIDDEN = -1e4
#: Characters from which a row is decoded in blocks.
LONG_ROW = 4_096


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    out = np.where((codes >= 32) & (codes < 127), codes - 32, 97)
    out[codes == 10] = 95
    out[codes >= 192] = 96
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights by name: for each direction ``x`` (input), ``h`` (recurrent) and
    ``b``; ``out`` and ``bias`` give tag scores, ``move`` scores transitions."""

    weights: dict[str, np.ndarray]
    allowed: np.ndarray

    @classmethod
    def new(cls, tags: int, allowed: np.ndarray, hidden: int = 24, seed: int = 7) -> Tagger:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        weights = {"out": normal(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for way in "fb":
            weights |= {f"x{way}": normal(SYMBOLS, 4 * hidden), f"h{way}": normal(hidden, 4 * hidden), f"b{way}": np.zeros(4 * hidden, np.float32)}
        return cls(weights, allowed)

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction over ``x`` (windows, characters), and what
        the backward pass needs."""
        w, u, b = (self.weights[k + way] for k in "xhb")
        n = u.shape[0]
        h = c = np.zeros((len(x), n), np.float32)
        states, steps = np.zeros((*x.shape, n), np.float32), []
        for t in range(x.shape[1]):
            gates = w[x[:, t]] + h @ u + b
            s, g = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
            before = (h, c)
            c = s[:, n : 2 * n] * c + s[:, :n] * g
            squashed = np.tanh(c)
            h = s[:, 2 * n :] * squashed
            states[:, t] = h
            steps.append((*before, s, g, squashed))
        return states, steps

    def _back(self, x: np.ndarray, way: str, steps: list, d: np.ndarray, grads: dict) -> None:
        u = self.weights["h" + way]
        n = u.shape[0]
        gx, gh, gb = np.zeros_like(self.weights["x" + way]), np.zeros_like(u), np.zeros(4 * n, np.float32)
        dh = dc = np.zeros((len(x), n), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            h, c, s, g, squashed = steps[t]
            dh = dh + d[:, t]
            dc = dc + dh * s[:, 2 * n :] * (1 - squashed**2)
            ds = np.concatenate([dc * g, dc * c, dh * squashed], axis=1) * s * (1 - s)
            gates = np.concatenate([ds, dc * s[:, :n] * (1 - g**2)], axis=1)
            np.add.at(gx, x[:, t], gates)
            gh += h.T @ gates
            gb += gates.sum(axis=0)
            dh, dc = gates @ u.T, dc * s[:, n : 2 * n]
        grads |= {"x" + way: gx, "h" + way: gh, "b" + way: gb}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores of each character of each window."""
        states = [self._run(x, "f")[0], self._run(x[:, ::-1], "b")[0][:, ::-1]]
        return np.concatenate(states, axis=2) @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``y``, and its gradients."""
        (f, fs), (b, bs) = self._run(x, "f"), self._run(x[:, ::-1], "b")
        states = np.concatenate([f, b[:, ::-1]], axis=2)
        emit = (states @ self.weights["out"] + self.weights["bias"]).astype(np.float64)
        move = self.weights["move"] + np.where(self.allowed, 0, FORBIDDEN)
        n, length, tags = emit.shape
        ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, length):
            ahead[:, t] = emit[:, t] + _logsum(ahead[:, t - 1, :, None] + move, 1)
        for t in range(length - 2, -1, -1):
            behind[:, t] = _logsum(move + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        whole = _logsum(ahead[:, -1], 1)
        rows = np.arange(n)[:, None]
        told = emit[rows, np.arange(length), y].sum(axis=1) + move[y[:, :-1], y[:, 1:]].sum(axis=1)
        share = np.exp(ahead + behind - whole[:, None, None])
        share[rows, np.arange(length), y] -= 1
        pairs = np.exp(ahead[:, :-1, :, None] + move + (emit + behind)[:, 1:, None, :] - whole[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        d = (share / n).astype(np.float32)
        grads = {"move": (pairs * self.allowed / n).astype(np.float32), "bias": d.sum(axis=(0, 1)), "out": states.reshape(-1, states.shape[2]).T @ d.reshape(-1, tags)}
        inner = d @ self.weights["out"].T
        half = f.shape[2]
        self._back(x, "f", fs, inner[:, :, :half], grads)
        self._back(x[:, ::-1], "b", bs, inner[:, ::-1, half:], grads)
        return float((whole - told).mean()), grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.01, seed: int = 7) -> list[float]:
        """Adam over random batches; returns the losses."""
        rng, losses = np.random.default_rng(seed), []
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[some], y[some])
            losses.append(loss)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[k] = self.weights[k] - pace * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        return losses

    def decode(self, emit: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """The best tags of each row of scores, of which ``lengths`` count."""
        if emit.shape[1] > LONG_ROW:
            return self.decode_blocks(emit, lengths)
        move = self.weights["move"] + np.where(self.allowed, 0, FORBIDDEN)
        best, came = emit[:, 0], np.zeros(emit.shape, np.int8)
        kept = [best]
        for t in range(1, emit.shape[1]):
            ways = best[:, :, None] + move
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + emit[:, t]
            kept.append(best)
        out = []
        for i, n in enumerate(lengths.tolist()):
            tag = int(kept[n - 1][i].argmax())
            tags = np.zeros(n, np.int8)
            for t in range(n - 1, -1, -1):
                tags[t] = tag
                tag = int(came[i, t, tag])
            out.append(tags)
        return out

    def decode_blocks(self, emit: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """:meth:`decode` for very long rows.

        A row is cut into blocks. The best ways through each block, from every tag to
        every tag, are found for all blocks at once and then joined, so a very long row
        takes no more steps than a block and a step for each block.
        """
        move = self.weights["move"] + np.where(self.allowed, 0, FORBIDDEN)
        rows, length, tags = emit.shape
        size = int(length**0.5)
        blocks = -(-length // size)
        # characters after the end of a row add nothing and keep the tag
        inside = np.arange(blocks * size)[None, :] < lengths[:, None]
        padded = np.zeros((rows, blocks * size, tags))
        padded[:, :length] = emit
        padded = np.where(inside[..., None], padded, 0).reshape(-1, size, tags)
        inside = inside.reshape(-1, size)
        stay = np.where(np.eye(tags, dtype=bool), 0, 2 * FORBIDDEN)
        best = np.broadcast_to(stay, (len(padded), tags, tags)) + padded[:, :1]
        came = np.zeros((size, len(padded), tags, tags), np.int8)
        for t in range(1, size):
            ways = best[..., None] + np.where(inside[:, t, None, None], move, stay)[:, None]
            came[t] = ways.argmax(axis=2)
            best = ways.max(axis=2) + padded[:, t, None]
        best = best.reshape(rows, blocks, tags, tags)
        starts, total = np.zeros((rows, blocks, tags), np.int8), np.zeros((rows, tags))
        ends = np.zeros((rows, blocks, tags), np.int8)
        begun = inside.reshape(rows, blocks, size)[:, :, 0]
        for k in range(blocks):
            enter = total[:, :, None] + (np.where(begun[:, k, None, None], move, stay) if k else stay)
            starts[:, k] = enter.argmax(axis=1)
            through = enter.max(axis=1)[:, :, None] + best[:, k]
            ends[:, k] = through.argmax(axis=1)
            total = through.max(axis=1)
        found = np.zeros((rows, blocks, size), np.int8)
        tag = total.argmax(axis=1)
        last, first = np.zeros((2, rows, blocks), np.int64)
        for k in range(blocks - 1, -1, -1):
            last[:, k] = tag
            first[:, k] = ends[np.arange(rows), k, tag]
            tag = starts[np.arange(rows), k, first[:, k]].astype(np.int64)
        tag, first, every = last.ravel(), first.ravel(), np.arange(rows * blocks)
        found = found.reshape(-1, size)
        for t in range(size - 1, -1, -1):
            found[:, t] = tag
            tag = came[t][every, first, tag]
        found = found.reshape(rows, -1)
        return [found[i, :n] for i, n in enumerate(lengths.tolist())]
