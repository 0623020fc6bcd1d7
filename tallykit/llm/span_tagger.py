"""A small character tagger: bidirectional LSTM with CRF transitions, in NumPy.

It reads windows of characters and marks spans of given kinds.  Training and
scoring both work on whole batches of windows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Characters a window holds; windows overlap by half.
WINDOW = 96

#: Windows scored at a time, which bounds the memory that a long text takes.
_TOGETHER = 512

_HIDDEN = 16
_CLASSES = 128


def char_classes(text: str) -> np.ndarray:
    """One class per character: ASCII as it is, letters beyond ASCII as 1, anything else there as 2."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if codes.size and codes.max() >= _CLASSES:
        return np.array([c if c < _CLASSES else 1 if chr(c).isalpha() else 2 for c in codes.tolist()], np.int64)
    return codes.astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Tags every character as outside, the first of a span, or a later one, per kind."""

    def __init__(self, kinds: Sequence[str], seed: int = 0) -> None:
        self.kinds = list(kinds)
        tags = 1 + 2 * len(self.kinds)
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {
            name: value
            for way in "fb"
            for name, value in (
                (f"{way}x", draw(_CLASSES, 4 * _HIDDEN)),
                (f"{way}h", draw(_HIDDEN, 4 * _HIDDEN)),
            )
        } | {"out": draw(2 * _HIDDEN, tags), "bias": draw(tags), "trans": draw(tags, tags)}
        #: A later character of a span only follows its own kind.
        self.allowed = np.ones((tags, tags), bool)
        for tag in range(2, tags, 2):
            self.allowed[:, tag] = False
            self.allowed[[tag - 1, tag], tag] = True

    def _run(self, way: str, x: np.ndarray, training: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for windows x (batch, time), and what ``training`` needs."""
        inputs, recurrent = self.weights[way + "x"], self.weights[way + "h"]
        n, steps = x.shape
        h = c = np.zeros((n, _HIDDEN), np.float32)
        states, trace = np.empty((steps, n, _HIDDEN), np.float32), []
        for t in range(steps):
            z = inputs[x[:, t]] + h @ recurrent
            gates = _sigmoid(z[:, : 3 * _HIDDEN])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * _HIDDEN :])
            before, last = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            states[t] = h
            if training:
                trace.append((i, f, o, g, before, last, tc))
        return states, trace

    def _back(self, way: str, x: np.ndarray, trace: list, grad: np.ndarray, grads: dict) -> None:
        """Add one direction's gradients, given those of its hidden states."""
        recurrent = self.weights[way + "h"]
        gx, gh = np.zeros_like(self.weights[way + "x"]), np.zeros_like(recurrent)
        dh = dc = np.zeros((x.shape[0], _HIDDEN), np.float32)
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, g, before, last, tc = trace[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - tc * tc)
            dz = np.concatenate(
                (dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)), axis=1
            )
            np.add.at(gx, x[:, t], dz)
            gh += last.T @ dz
            dh, dc = dz @ recurrent.T, dc * f
        grads[way + "x"], grads[way + "h"] = gx, gh

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Scores (batch, time, tag) of windows of character classes."""
        forward, _ = self._run("f", x, training=False)
        backward, _ = self._run("b", x[:, ::-1], training=False)
        both = np.concatenate((forward, backward[::-1]), axis=2)
        return (both @ self.weights["out"] + self.weights["bias"]).transpose(1, 0, 2)

    def _step(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log-likelihood for windows x with tags y."""
        n, steps = x.shape
        forward, f_trace = self._run("f", x)
        backward, b_trace = self._run("b", x[:, ::-1])
        both = np.concatenate((forward, backward[::-1]), axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        moves = np.exp(self.weights["trans"]) * self.allowed
        ahead, behind = np.empty_like(odds), np.empty_like(odds)
        ahead[0] = odds[0] / odds[0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            a = (ahead[t - 1] @ moves) * odds[t]
            ahead[t] = a / a.sum(axis=1, keepdims=True)
        behind[-1] = 1
        d_moves = np.zeros_like(moves)
        for t in range(steps - 1, 0, -1):
            after = odds[t] * behind[t]
            b = after @ moves.T
            scale = (ahead[t - 1] * b).sum(axis=1, keepdims=True)
            d_moves += (ahead[t - 1] / scale).T @ after * moves
            behind[t - 1] = b / b.sum(axis=1, keepdims=True)
        expected = ahead * behind
        expected /= expected.sum(axis=2, keepdims=True)
        rows = np.arange(n)
        for t in range(steps):
            expected[t, rows, y[:, t]] -= 1
        np.subtract.at(d_moves, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        expected /= n
        grads = {
            "out": np.einsum("tnh,tnk->hk", both, expected),
            "bias": expected.sum(axis=(0, 1)),
            "trans": d_moves / n,
        }
        d_both = expected @ self.weights["out"].T
        self._back("f", x, f_trace, d_both[:, :, :_HIDDEN], grads)
        self._back("b", x[:, ::-1], b_trace, d_both[::-1, :, _HIDDEN:], grads)
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 48, seed: int = 0) -> SpanTagger:
        """Train on windows x with tags y by Adam, on random batches."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = random.integers(0, len(x), batch)
            rate = 0.02 * (1 - step / (steps + 1)) + 0.001
            for k, g in self._step(x[rows], y[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * move).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tags of sequences (batch, time, tag), by Viterbi."""
        moves = np.where(self.allowed, self.weights["trans"], -1e9)
        n, steps, tags = scores.shape
        start = np.where(np.arange(tags) % 2 + (np.arange(tags) == 0), 0, -1e9)
        best, came = scores[:, 0] + start, np.zeros((steps, n, tags), np.int8)
        for t in range(1, steps):
            paths = best[:, :, None] + moves
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
        out = np.empty((n, steps), np.int8)
        out[:, -1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(n), out[:, t]]
        return out

    def tags(self, spans: Sequence[tuple[int, int, str]], size: int) -> np.ndarray:
        """Tags of ``size`` characters with the given spans (start, end, kind)."""
        tags = np.zeros(size, np.int64)
        for start, end, kind in spans:
            k = 2 * self.kinds.index(kind) + 1
            tags[start:end] = k + 1
            tags[start] = k
        return tags

    def find(self, text: str, near: Sequence[int]) -> list[tuple[int, int, str]]:
        """Spans (start, end, kind) in the parts of ``text`` around the positions ``near``.

        Windows overlap by half; at each character the scores of its windows
        are added, the nearer to a window's middle the more they weigh, and one
        Viterbi pass over each stretch of neighbouring windows settles all spans.
        """
        half = WINDOW // 2
        cells = sorted({c for p in near for c in (p // half - 1, p // half) if c >= 0} | ({0} if len(near) else set()))
        if not cells:
            return []
        padded = np.zeros((cells[-1] + 2) * half, np.int64)
        classes = char_classes(text)[: len(padded)]
        padded[: len(classes)] = classes
        weight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.float32) + 1
        stretches: list[list[int]] = []
        for cell in cells:
            if stretches and stretches[-1][-1] == cell - 1:
                stretches[-1].append(cell)
            else:
                stretches.append([cell])
        found = []
        for stretch in stretches:
            total = np.zeros(((len(stretch) + 1) * half, len(self.weights["bias"])), np.float32)
            norm = np.zeros(len(total), np.float32)
            for first in range(0, len(stretch), _TOGETHER):
                part = stretch[first : first + _TOGETHER]
                scores = self.emissions(np.stack([padded[c * half : c * half + WINDOW] for c in part])) * weight[:, None]
                for k, s in enumerate(scores, first):
                    total[k * half : k * half + WINDOW] += s
                    norm[k * half : k * half + WINDOW] += weight
            tags = self.decode((total / norm[:, None])[None])[0]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], (tags > 0) * (tags + tags % 2), [0]))) != 0)
            starts = set(np.flatnonzero(tags % 2).tolist())
            cuts = sorted(set(edges.tolist()) | starts)
            offset = stretch[0] * half
            for a, b in zip(cuts, cuts[1:] + [len(tags)]):
                if a < len(tags) and tags[a]:
                    found.append((offset + a, min(offset + b, len(text)), self.kinds[(int(tags[a]) - 1) // 2]))
        return found
