"""A small gated recurrent network over symbols, in numpy.

The network reads one symbol at a time and predicts the next in two steps: its
class, then the symbol within the class, so a prediction costs two short
softmaxes instead of one over all symbols. Symbol 0 is a class of its own.
"""

from __future__ import annotations

import numpy as np

#: Symbols in each class.
CLASS_SIZE = 32
#: The symbol that ends a text; a new text starts from it with an empty state.
END = 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _row_sums(rows: np.ndarray, names: np.ndarray, size: int) -> np.ndarray:
    """Sum the rows of each name."""
    order = np.argsort(names, kind="stable")
    found, starts = np.unique(names[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[found] = np.add.reduceat(rows[order], starts)
    return out


class RecurrentModel:
    """Weights, training by truncated backpropagation, and scoring of whole texts."""

    def __init__(self, counts: np.ndarray, width: int = 16, seed: int = 5) -> None:
        """Start from the frequencies of the symbols."""
        rng = np.random.default_rng(seed)
        self.width, self.symbols = width, len(counts)
        self.classes = 1 + -(-(self.symbols - 1) // CLASS_SIZE)
        padded = np.zeros(1 + (self.classes - 1) * CLASS_SIZE)
        padded[:self.symbols] = counts + 0.5
        mass = np.concatenate([padded[:1], padded[1:].reshape(-1, CLASS_SIZE).sum(1)])

        def small(*shape):
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.weights = {
            "input": small(self.symbols, 3 * width), "state": small(width, 3 * width),
            "class": small(width, self.classes), "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "symbol": small(len(padded), width),
            "symbol_bias": np.log(np.maximum(padded, 1e-9)).astype(np.float32)}

    @classmethod
    def restored(cls, state: dict) -> RecurrentModel:
        """A model from the ``vars`` of another."""
        model = cls.__new__(cls)
        vars(model).update(state)
        return model

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        h, w = self.width, self.weights
        given, past = w["input"][symbols], state @ w["state"]
        gates = _sigmoid(given[:, :2 * h] + past[:, :2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        fresh = np.tanh(given[:, 2 * h:] + reset * past[:, 2 * h:])
        return fresh + keep * (state - fresh), keep, reset, fresh, past[:, 2 * h:]

    def _members(self, classes: np.ndarray):
        """The places of each class above 0 among ``classes``, with the class's symbols."""
        order = np.argsort(classes, kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(1, self.classes + 1))
        for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
            if a < b:
                yield order[a:b], slice(1 + (c - 1) * CLASS_SIZE, 1 + c * CLASS_SIZE)

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target after its state."""
        w = self.weights
        classes = (targets + CLASS_SIZE - 1) // CLASS_SIZE
        logits = states @ w["class"] + w["class_bias"]
        out = logits[np.arange(len(targets)), classes] - np.log(np.exp(logits).sum(1))
        for at, symbols in self._members(classes):
            inside = states[at] @ w["symbol"][symbols].T + w["symbol_bias"][symbols]
            out[at] += inside[np.arange(len(at)), targets[at] - symbols.start] - np.log(np.exp(inside).sum(1))
        return out

    def score(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window: int = 64) -> np.ndarray:
        """Log-probability of each whole text; each has ``sizes`` symbols, the last of them the end.

        Texts run side by side, the longest first, and keep their state from one window to the next.
        """
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, int(sizes.max(initial=0)) + 1), "right")
        total = np.zeros(len(sizes))
        state = np.zeros((len(sizes), self.width), np.float32)
        last = np.full(len(sizes), END)
        for begin in range(0, len(active), window):
            states, targets, rows = [], [], []
            for t in range(begin, min(begin + window, len(active))):
                n = active[t]
                state = self._step(last[:n], state[:n])[0]
                last = symbols[starts[:n] + t]
                states.append(state)
                targets.append(last)
                rows.append(np.arange(n))
            logs = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(rows), weights=logs, minlength=len(total))
        out = np.empty(len(total))
        out[order] = total
        return out

    def fit(self, stream: np.ndarray, windows: int = 2_000, streams: int = 64, window: int = 24,
            rate: float = 0.006) -> None:
        """Learn from texts laid end to end, by backpropagation through about ``windows`` windows of symbols."""
        length = -(-(len(stream) - 1) // streams)
        if length < 1:
            return
        # The last streams are filled up with ends, whose followers (-1) teach nothing.
        spare = streams * length + 1 - len(stream)
        given = np.append(stream[:-1], np.full(spare, END, stream.dtype)).reshape(streams, length).T
        wanted = np.append(stream[1:], np.full(spare, -1, stream.dtype)).reshape(streams, length).T
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        passes = max(1, round(windows / -(-length // window)))
        step, steps = 0, passes * -(-length // window)
        for _ in range(passes):
            state = np.zeros((streams, self.width), np.float32)
            for at in range(0, length, window):
                slopes, state = self._slopes(given[at:at + window], wanted[at:at + window], state)
                step += 1
                speed = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, g in slopes.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (speed * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)

    def _slopes(self, given: np.ndarray, wanted: np.ndarray, state: np.ndarray):
        """Gradient of the mean loss over one window, and the state after it."""
        w, h = self.weights, self.width
        before, saved = [], []
        for symbols in given:
            state = state * (symbols != END)[:, None]
            before.append(state)
            state, *rest = self._step(symbols, state)
            saved.append((state, *rest))
        states, targets = np.concatenate([s[0] for s in saved]), np.maximum(wanted.ravel(), 0)
        taught = (wanted.ravel() >= 0)[:, None]
        rows = np.arange(len(targets))
        classes = (targets + CLASS_SIZE - 1) // CLASS_SIZE
        error = np.exp(_log_softmax(states @ w["class"] + w["class_bias"]))
        error[rows, classes] -= 1
        error *= taught
        slopes = {"class": states.T @ error, "class_bias": error.sum(0),
                  "symbol": np.zeros_like(w["symbol"]), "symbol_bias": np.zeros_like(w["symbol_bias"])}
        back = error @ w["class"].T
        for at, symbols in self._members(classes):
            error = np.exp(_log_softmax(states[at] @ w["symbol"][symbols].T + w["symbol_bias"][symbols]))
            error[np.arange(len(at)), targets[at] - symbols.start] -= 1
            error *= taught[at]
            slopes["symbol"][symbols], slopes["symbol_bias"][symbols] = error.T @ states[at], error.sum(0)
            back[at] += error @ w["symbol"][symbols]
        back = back.reshape(len(given), -1, h)
        slopes["state"], later, inputs = np.zeros_like(w["state"]), np.zeros_like(state), []
        for t in reversed(range(len(given))):
            _, keep, reset, fresh, past = saved[t]
            change = back[t] + later
            fresh_slope = change * (1 - keep) * (1 - fresh * fresh)
            gates = np.hstack([change * (before[t] - fresh) * keep * (1 - keep),
                               fresh_slope * past * reset * (1 - reset)])
            through = np.hstack([gates, fresh_slope * reset])
            slopes["state"] += before[t].T @ through
            inputs.append(np.hstack([gates, fresh_slope]))
            later = (change * keep + through @ w["state"].T) * (given[t] != END)[:, None]
        slopes["input"] = _row_sums(np.concatenate(inputs[::-1]), given.ravel(), self.symbols)
        return {k: v / max(1, int(taught.sum())) for k, v in slopes.items()}, state
