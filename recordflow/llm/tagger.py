"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

# Printable ASCII one by one, letters of other scripts together, the rest together.
SYMBOLS = 97


def symbols(text: str) -> np.ndarray:
    """The input id of every character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 32, np.where(codes > 191, 95, 96))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Scores tags for windows of characters and decodes the best sequence of tags."""

    def __init__(self, tags: int, embed: int = 12, hidden: int = 20, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {
            "embed": rng.normal(0, 0.3, (SYMBOLS, embed)),
            "out": rng.normal(0, 0.2, (2 * hidden, tags)),
            "bias": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        for side in "fb":
            self.p[f"w{side}"] = rng.normal(0, 0.25, (embed + hidden, 4 * hidden))
            self.p[f"c{side}"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for inputs (window, character, feature), and what training needs."""
        n, size, _ = x.shape
        h, c = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
        states, kept = np.zeros((n, size, self.hidden)), []
        for t in range(size) if side == "f" else range(size - 1, -1, -1):
            joined = np.concatenate([x[:, t], h], axis=1)
            gates = joined @ self.p[f"w{side}"] + self.p[f"c{side}"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[:, t] = h
            kept.append((t, joined, i, f, o, g, before, squashed))
        return states, kept

    def _states(self, ids: np.ndarray, side: str) -> np.ndarray:
        """Hidden states of one direction as in ``_run``, without what only training needs."""
        n, size = ids.shape
        embed = self.p["embed"].shape[1]
        # What an input adds to the gates depends on its symbol alone.
        inputs, weights = self.p["embed"] @ self.p[f"w{side}"][:embed] + self.p[f"c{side}"], self.p[f"w{side}"][embed:]
        h, c = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
        states = np.zeros((n, size, self.hidden))
        for t in range(size) if side == "f" else range(size - 1, -1, -1):
            gates = inputs[ids[:, t]] + h @ weights
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            c = f * c + i * np.tanh(gates[:, 3 * self.hidden :])
            h = o * np.tanh(c)
            states[:, t] = h
        return states

    def emissions(self, ids: np.ndarray) -> np.ndarray:
        """Scores by window, character and tag."""
        return np.concatenate([self._states(ids, "f"), self._states(ids, "b")], axis=2) @ self.p["out"] + self.p["bias"]

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags for scores (character, tag)."""
        return self.decode_all(scores, np.array([0, len(scores)]))

    def decode_all(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The best tags of several texts, none empty, whose scores follow one another; text ``i`` begins at ``bounds[i]``.

        Each step takes the next character of all texts that have one.
        """
        sizes = np.diff(bounds)
        longest = np.argsort(-sizes, kind="stable")
        starts, left = bounds[longest], np.searchsorted(-sizes[longest], -np.arange(sizes.max()), side="left")
        total, back = scores[starts], []
        for t in range(1, len(left)):
            options = total[: left[t], :, None] + self.p["moves"]
            back.append(options.argmax(axis=1).astype(np.int16))
            total[: left[t]] = options.max(axis=1) + scores[starts[: left[t]] + t]
        tags, path = total.argmax(axis=1), np.zeros(len(scores), np.int64)
        path[starts + sizes[longest] - 1] = tags
        for t in range(len(left) - 1, 0, -1):
            tags[: left[t]] = back[t - 1][np.arange(left[t]), tags[: left[t]]]
            path[starts[: left[t]] + t - 1] = tags[: left[t]]
        return path

    def _gradients(self, ids: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the negative log-likelihood of ``tags``, by forward-backward and back-propagation."""
        n, size = ids.shape
        x = self.p["embed"][ids]
        runs = {side: self._run(x, side) for side in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        scores, moves = states @ self.p["out"] + self.p["bias"], self.p["moves"]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, size):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            behind[:, size - 1 - t] = _logsum(moves + (scores[:, size - t] + behind[:, size - t])[:, None, :], 2)
        whole = _logsum(ahead[:, -1], 1)
        error = np.exp(ahead + behind - whole[:, None, None])
        error[np.arange(n)[:, None], np.arange(size), tags] -= 1
        pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - whole[:, None, None, None]
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        grad["moves"] = np.exp(pairs).sum(axis=(0, 1))
        np.add.at(grad["moves"], (tags[:, :-1], tags[:, 1:]), -1)
        grad["out"] = np.einsum("nth,ntk->hk", states, error)
        grad["bias"] = error.sum(axis=(0, 1))
        into = error @ self.p["out"].T
        dx = np.zeros_like(x)
        for side, part in (("f", into[:, :, : self.hidden]), ("b", into[:, :, self.hidden :])):
            dh, dc = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
            for t, joined, i, f, o, g, before, squashed in reversed(runs[side][1]):
                dh = dh + part[:, t]
                dc = dc + dh * o * (1 - squashed**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                grad[f"w{side}"] += joined.T @ gates
                grad[f"c{side}"] += gates.sum(axis=0)
                down = gates @ self.p[f"w{side}"].T
                dx[:, t] += down[:, : x.shape[2]]
                dh, dc = down[:, x.shape[2] :], dc * f
        np.add.at(grad["embed"], ids, dx)
        return grad

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 48, rate: float = 0.01, seed: int = 1) -> Tagger:
        """Train on windows of equal size by Adam steps."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(rng.permutation(len(ids)), max(1, len(ids) // batch)):
                step += 1
                for k, g in self._gradients(ids[rows], tags[rows]).items():
                    g = np.clip(g / len(rows), -1, 1)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    pace = rate * (1 - epoch / epochs)
                    self.p[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self
