"""A gated recurrent language model in NumPy, for one task's share of the work.

The output is factored as in Goodman (2001): a softmax over classes, then one over the members of
the right class. Arrays put the lanes, which are texts read side by side, last.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.arrays import find_run_offsets

# The tokens whose states are held at once when scoring.
_SCORING_BATCH_TOKENS = 2**13


@dataclass(frozen=True)
class NetworkShape:
    """A network's sizes. Unit `u` is member `u % members` of class `u // members`."""

    classes: int = 32
    members: int = 64
    hidden: int = 16

    @property
    def units(self) -> int:
        """How many different inputs and outputs there are."""
        return self.classes * self.members

    def layout(self) -> dict[str, tuple[int, ...]]:
        """The weight arrays. Gates go update, reset, candidate; an extra last column is a bias."""
        return {
            "embedding": (self.hidden, self.units),
            "input": (3 * self.hidden, self.hidden + 1),
            "recurrent": (3 * self.hidden, self.hidden),
            "class": (self.classes, self.hidden + 1),
            "member": (self.classes, self.members, self.hidden + 1),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The weight arrays as views of one vector."""
        layout = self.layout()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in layout.values()])
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(layout.items(), parts)
        }


class GruNetwork:
    """The model. The unit `end` closes every text; the next starts from it with an empty state."""

    def __init__(self, shape: NetworkShape, end: int, flat: np.ndarray) -> None:
        self.shape, self.end = shape, end
        self.flat = flat.astype(np.float32)
        self.weights = shape.split(self.flat)

    def __reduce__(self):
        return type(self), (self.shape, self.end, self.flat)

    @classmethod
    def initial(
        cls, shape: NetworkShape, end: int, frequencies: np.ndarray, seed: int = 42
    ) -> GruNetwork:
        """A network with random inner weights that predicts the units by their `frequencies`."""
        size = sum(map(math.prod, shape.layout().values()))
        network = cls(shape, end, np.random.default_rng(seed).normal(0, 0.2, size))
        by_class = frequencies.reshape(shape.classes, shape.members)
        for name, mass in (("class", by_class.sum(axis=1)), ("member", by_class)):
            network.weights[name][...] = 0
            network.weights[name][..., -1] = np.log(
                mass / mass.sum(axis=-1, keepdims=True)
            )
        # Update gates that start half to nearly closed give the state both short and long memory.
        network.weights["input"][: shape.hidden, -1] = np.linspace(-2, 0, shape.hidden)
        return network

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole text, its state carried across windows."""
        lengths = np.diff(offsets)
        lanes = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lanes))
        state = self.empty_state(len(lanes))
        done = 0
        while len(lanes := lanes[lengths[lanes] > done]):
            # Stop with the middle lane, so that half of a window at least is not padding.
            steps = min(
                -(-_SCORING_BATCH_TOKENS // len(lanes)),
                lengths[lanes[len(lanes) // 2]] - done,
            )
            times = np.arange(done, done + steps)[:, None]
            places = offsets[lanes] + np.minimum(times, lengths[lanes] - 1)
            inputs = np.where(times > 0, units[places - 1], self.end)
            states = self._run(self._embed(inputs), state[:, : len(lanes)])[0]
            scores = self._output(states, units[places]).reshape(places.shape)
            totals[lanes] += np.sum(
                scores, axis=0, dtype=float, where=times < lengths[lanes]
            )
            state, done = states[-1], done + steps
        return totals

    def train(self, units: np.ndarray, window: int, steps: int, rate: float) -> None:
        """One pass of Adam over consecutive texts, in about `steps` steps of a falling `rate`.

        The stream is cut into lanes. States flow on from window to window, gradients do not.
        """
        n_lanes = -(-len(units) // (window * steps))
        targets = np.resize(units, n_lanes * -(-len(units) // n_lanes))
        inputs = np.insert(targets[:-1], 0, self.end)
        inputs, targets = (
            stream.reshape(n_lanes, -1).T.copy() for stream in (inputs, targets)
        )
        state = self.empty_state(n_lanes)
        mean = np.zeros_like(self.flat)
        square = np.zeros_like(self.flat)
        for step, start in enumerate(range(0, len(inputs), window), start=1):
            part = slice(start, start + window)
            gradient, state = self.gradient(inputs[part], targets[part], state)
            # Without this floor, the moments of unused weights fade into slow subnormal numbers.
            gradient += 1e-15
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            size = (
                rate
                * (1 - start / len(inputs))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            self.flat -= size * mean / (np.sqrt(square) + 1e-5)

    def empty_state(self, n_lanes: int) -> np.ndarray:
        """The state before a text."""
        return np.zeros((self.shape.hidden, n_lanes), np.float32)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean loss over one window (time by lane), and the state after it."""
        flat = np.zeros_like(self.flat)
        slopes = self.shape.split(flat)
        hidden = self.shape.hidden
        embedded = self._embed(inputs)
        goes_on = (inputs != self.end).astype(np.float32)
        states, previous, gates, recalled = self._run(embedded, state, goes_on)
        errors = np.empty((targets.size, hidden + 1), np.float32)
        self._output(states, targets, slopes, errors)
        errors = errors.reshape(*targets.shape, -1)[..., :-1].transpose(0, 2, 1).copy()

        # Going back in time, `gates` and `recalled` are overwritten by their gradients.
        carried = self.empty_state(inputs.shape[1])
        for time in reversed(range(len(inputs))):
            update, reset, candidate = gates[time].reshape(3, hidden, -1)
            error = errors[time] + carried
            taken = error * update
            passed = error - taken
            into_candidate = taken * (1 - candidate * candidate)
            into_recall = into_candidate * reset
            update *= 2 * passed * (candidate - previous[time])
            reset[:] = 2 * into_recall * (1 - reset) * recalled[time, 2 * hidden :]
            candidate[:] = into_candidate
            recalled[time, : 2 * hidden] = gates[time, : 2 * hidden]
            recalled[time, 2 * hidden :] = into_recall
            carried = (passed + self.weights["recurrent"].T @ recalled[time]) * goes_on[
                time
            ]

        slopes["recurrent"][:] = (recalled @ previous.transpose(0, 2, 1)).sum(axis=0)
        slopes["input"][:] = (gates @ embedded.transpose(0, 2, 1)).sum(axis=0)
        into_embedding = self.weights["input"].T @ gates
        used = inputs.ravel().astype(np.intp)
        for row, slope in enumerate(slopes["embedding"]):
            slope[:] = np.bincount(
                used, into_embedding[:, row].ravel(), self.shape.units
            )
        return flat / targets.size, states[-1]

    def _embed(self, inputs: np.ndarray) -> np.ndarray:
        """Time by feature by lane, with a last feature of 1."""
        embedded = np.ones((self.shape.hidden + 1, *inputs.shape), np.float32)
        np.take(
            self.weights["embedding"], inputs, axis=1, out=embedded[:-1], mode="clip"
        )
        return embedded.transpose(1, 0, 2)

    def _run(
        self, embedded: np.ndarray, state: np.ndarray, goes_on: np.ndarray | None = None
    ):
        """The states after and before each step, its gates, and what it recalled of the state."""
        hidden = self.shape.hidden
        gates = self.weights["input"] @ embedded
        recalled = np.empty_like(gates)
        states, previous = np.empty((2, len(gates), *state.shape), np.float32)
        for time, (gate, recall) in enumerate(zip(gates, recalled)):
            if goes_on is not None:
                state = np.multiply(state, goes_on[time], out=previous[time])
            np.matmul(self.weights["recurrent"], state, out=recall)
            switches = gate[: 2 * hidden]
            candidate = gate[2 * hidden :]
            # The logistic function of twice the input, by way of the faster tanh.
            switches += recall[: 2 * hidden]
            np.tanh(switches, out=switches)
            switches *= 0.5
            switches += 0.5
            candidate += switches[hidden:] * recall[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, switches[:hidden] * (candidate - state), out=states[time]
            )
        return states, previous, gates, recalled

    def _output(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        slopes: dict[str, np.ndarray] | None = None,
        errors: np.ndarray | None = None,
    ) -> np.ndarray:
        """Each target's log probability. Fills the output `slopes` and the states' `errors`."""
        features = np.ones((*targets.shape, self.shape.hidden + 1), np.float32)
        features[..., :-1] = states.transpose(0, 2, 1)
        order = np.argsort(targets.ravel(), kind="stable")
        features = features.reshape(targets.size, -1).take(order, axis=0)
        classes, members = np.divmod(
            targets.ravel()[order].astype(np.intp), self.shape.members
        )
        cuts = find_run_offsets(classes)
        layers = [("class", ..., slice(None), classes)]
        layers += [
            ("member", classes[a], slice(a, b), members) for a, b in zip(cuts, cuts[1:])
        ]

        scores = np.zeros(targets.size, np.float32)
        back = np.zeros_like(features)
        for name, which, rows, answers in layers:
            weights = self.weights[name][which]
            logits = weights @ features[rows].T
            logits -= logits.max(axis=0)
            right = answers[rows] * logits.shape[1] + np.arange(logits.shape[1])
            chosen = logits.take(right)
            totals = np.exp(logits, out=logits).sum(axis=0)
            scores[rows] += chosen - np.log(totals)
            if slopes is not None:
                logits *= 1 / totals
                logits.ravel()[right] -= 1
                slopes[name][which] = logits @ features[rows]
                back[rows] += logits.T @ weights
        restore = np.empty_like(order)
        restore[order] = np.arange(len(order))
        if errors is not None:
            np.take(back, restore, axis=0, out=errors, mode="clip")
        return scores[restore]
