"""A GRU language model for next-symbol prediction, implemented in NumPy.

The cell follows Cho et al. (2014). The output is a class-factored softmax, as in Goodman, "Classes
for Fast Maximum Entropy Training" (2001): symbol `s` is member `s // classes` of class
`s % classes`, so a prediction needs two small softmaxes instead of one over the whole vocabulary.

Texts are concatenated into one stream, each terminated by `END`. The hidden state is reset only at
`END`. Segments of the stream are batched as the columns of a window. States and logits also have
one column per example, so NumPy can vectorize over long rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from tillcards.llm.learning import Adam, Shapes, Weights
from tillcards.llm.words import run_offsets

END = 0

# Backpropagation is truncated to one window. Short streams use a smaller batch (fewer columns) so
# that they still get enough optimizer steps.
WINDOW = 16
MAX_COLUMNS = 1000
MIN_STEPS = 100


@dataclass(frozen=True)
class Gru:
    """A GRU with a vocabulary of `classes * classes` symbols and `hidden` hidden units."""

    classes: int
    hidden: int
    flat: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, classes: int, hidden: int, seed: int
    ) -> Gru:
        """Initialize a model to the unigram distribution of `counts`, which must be positive."""
        rng = np.random.default_rng(seed)
        weights = Weights.of(_param_shapes(classes, hidden))
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Vary the update gate bias so that units start with different memory timescales.
        weights.gate_bias[hidden : 2 * hidden, 0] = np.linspace(-1, 3, hidden)
        counts_by_class = counts.reshape(classes, classes).T
        weights.to_class[:, -1] = np.log(counts_by_class.sum(axis=1))
        weights.to_member[:, :, -1] = np.log(counts_by_class)
        return cls(classes, hidden, weights.flat)

    def weights(self) -> Weights:
        """Return the flat parameter vector as named weights."""
        return Weights.of(_param_shapes(self.classes, self.hidden), self.flat)

    def trained(self, stream: np.ndarray, learning_rate: float) -> Gru:
        """Return a copy trained for one epoch with truncated backpropagation through time."""
        model = replace(self, flat=self.flat.copy())
        batch_size = min(max(len(stream) // (WINDOW * MIN_STEPS), 1), MAX_COLUMNS)
        num_steps = -(-len(stream) // (batch_size * WINDOW))
        # Pad the last column by wrapping around to the start of the stream.
        inputs, targets = (
            np.resize(symbols, (batch_size, num_steps, WINDOW))
            .transpose(1, 2, 0)
            .copy()
            for symbols in (np.roll(stream, 1), stream)
        )
        optimizer = Adam(model.flat)
        state = np.zeros((self.hidden, batch_size), self.flat.dtype)
        for step in range(num_steps):
            gradient, state = model.gradient(inputs[step], targets[step], state)
            gradient /= max(float(np.linalg.norm(gradient)), 1.0)
            optimizer.step(gradient, learning_rate * (1 - step / num_steps))
        return model

    def log_likelihoods(self, stream: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each complete text in the stream.

        Each text occupies one batch column, whose state carries across windows until the text ends.
        """
        weights = self.weights()
        cell = _GruCell(weights)
        stops = np.flatnonzero(stream == END) + 1
        lengths = np.diff(stops, prepend=0)
        totals = np.zeros(len(stops))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(stops), MAX_COLUMNS):
            batch, offset = longest_first[batch_start : batch_start + MAX_COLUMNS], 0
            state = np.zeros((self.hidden, len(batch)), self.flat.dtype)
            while len(batch := batch[lengths[batch] > offset]):
                num_steps = min(
                    WINDOW * MAX_COLUMNS // len(batch), lengths[batch[0]] - offset
                )
                indices = (
                    stops[batch]
                    - lengths[batch]
                    + offset
                    + np.arange(-1, num_steps)[:, None]
                )
                symbols = stream.take(indices, mode="wrap")
                states = [h for h, _ in cell.run(symbols[:-1], state[:, : len(batch)])]
                log_probs = _OutputLayer(weights, states, symbols[1:]).log_chances()
                totals[batch] += log_probs.sum(
                    0, np.float64, where=indices[1:] < stops[batch]
                )
                state, offset = states[-1], offset + num_steps
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean cross-entropy loss and the final hidden state."""
        weights = self.weights()
        grads = replace(self, flat=np.zeros_like(self.flat)).weights()
        cell = _GruCell(weights)
        states, cache = zip(*cell.run(inputs, state))
        cell.backward(
            inputs, cache, _OutputLayer(weights, states, targets).backward(grads), grads
        )
        return grads.flat / inputs.size, states[-1]


def _param_shapes(classes: int, hidden: int) -> Shapes:
    """Return the parameter shapes. Cell rows are stacked as reset gate, update gate, candidate.

    The last column of each output matrix is its bias.
    """
    return {
        "embedding": (hidden, classes * classes),
        "from_input": (3 * hidden, hidden),
        "from_state": (3 * hidden, hidden),
        "gate_bias": (3 * hidden, 1),
        "to_class": (classes, hidden + 1),
        "to_member": (classes, classes, hidden + 1),
    }


class _GruCell:
    """A GRU cell that precomputes each symbol's input projection as a lookup table."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        self.hidden = len(weights.embedding)
        # Gates use sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, with the inner 1 / 2 folded into the weights.
        scale = np.repeat([0.5, 0.5, 1], self.hidden).astype(weights.flat.dtype)[
            :, None
        ]
        self.fed = scale * (weights.from_input @ weights.embedding + weights.gate_bias)
        self.from_state = scale * weights.from_state

    def run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> Iterator[tuple[np.ndarray, tuple]]:
        """Yield the hidden state after each input row, with the activations `backward` needs."""
        hidden = self.hidden
        half = np.array(0.5, state.dtype)
        for symbols, mask in zip(
            inputs.astype(np.intp), (inputs != END).astype(state.dtype)
        ):
            prev_state = state * mask
            h_proj = self.from_state @ prev_state
            x_proj = self.fed.take(symbols, 1, mode="clip")
            gates = x_proj[:-hidden]
            candidate = x_proj[-hidden:]
            recurrent_term = h_proj[-hidden:]
            gates += h_proj[:-hidden]
            np.tanh(gates, gates)
            gates *= half
            gates += half
            recurrent_term *= gates[:hidden]
            candidate += recurrent_term
            np.tanh(candidate, candidate)
            gated_delta = prev_state - candidate
            gated_delta *= gates[hidden:]
            state = candidate + gated_delta
            yield state, (
                mask,
                prev_state,
                gates,
                recurrent_term,
                candidate,
                gated_delta,
            )

    def backward(
        self,
        inputs: np.ndarray,
        cache: Sequence[tuple],
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate the per-step state gradients and write the cell's gradients to `grads`."""
        hidden, weights = self.hidden, self.weights
        d_x_proj = np.empty((3 * hidden, *inputs.shape), d_states.dtype)
        d_state = 0
        d_h_proj = np.empty_like(d_x_proj[:, 0])
        d_reset, d_update, d_recurrent_term = np.split(d_h_proj, 3)
        for step in reversed(range(len(inputs))):
            mask, prev_state, gates, recurrent_term, candidate, gated_delta = cache[
                step
            ]
            d_state = d_state + d_states[:, step]
            one_minus_gates = 1 - gates
            d_candidate = d_state * one_minus_gates[hidden:]
            np.multiply(d_candidate, gated_delta, d_update)
            d_candidate *= 1 - candidate * candidate
            np.multiply(d_candidate, recurrent_term * one_minus_gates[:hidden], d_reset)
            np.multiply(d_candidate, gates[:hidden], d_recurrent_term)
            d_x_proj[:-hidden, step], d_x_proj[-hidden:, step] = (
                d_h_proj[:-hidden],
                d_candidate,
            )
            grads.from_state += d_h_proj @ prev_state.T
            d_state = (
                d_state * gates[hidden:] + weights.from_state.T @ d_h_proj
            ) * mask
        order = np.argsort(inputs.ravel(), kind="stable")
        symbols = inputs.ravel()[order]
        starts = run_offsets(symbols)[:-1]
        d_symbol_proj = np.add.reduceat(
            _take_columns(d_x_proj.reshape(3 * hidden, -1), order), starts, 1
        )
        grads.embedding[:, symbols[starts]] = weights.from_input.T @ d_symbol_proj
        grads.from_input[:] = (
            d_symbol_proj @ _take_columns(weights.embedding, symbols[starts]).T
        )
        grads.gate_bias[:, 0] = d_symbol_proj.sum(axis=1)


class _OutputLayer:
    """Class and member softmaxes over a window's hidden states, sorted by target class."""

    def __init__(
        self, weights: Weights, states: Sequence[np.ndarray], targets: np.ndarray
    ) -> None:
        members, classes = np.divmod(targets.ravel(), len(weights.to_class))
        order = np.argsort(classes, kind="stable")
        self.weights = weights
        self.places = np.empty(targets.shape, np.intp)
        self.places.ravel()[order] = np.arange(len(order))
        self.states = np.ones((len(states[0]) + 1, len(order)), weights.flat.dtype)
        np.hstack(states).take(order, 1, self.states[:-1], "clip")

        stops = np.bincount(classes).cumsum().tolist()
        self.parts = [*enumerate(map(slice, [0, *stops], stops))]
        class_logits = weights.to_class @ self.states
        member_logits = np.empty_like(class_logits)
        for class_id, cols in self.parts:
            np.matmul(
                weights.to_member[class_id],
                self.states[:, cols],
                member_logits[:, cols],
            )
        self.classes = _Softmax(class_logits, classes[order])
        self.members = _Softmax(member_logits, members[order])

    def log_chances(self) -> np.ndarray:
        """Return the log-probability of each target."""
        return (self.classes.log_chances() + self.members.log_chances())[self.places]

    def backward(self, grads: Weights) -> np.ndarray:
        """Write the output weight gradients to `grads` and return the hidden state gradients."""
        d_class_logits = self.classes.gradient()
        d_member_logits = self.members.gradient()
        grads.to_class[:] = d_class_logits @ self.states.T
        d_states = np.empty_like(self.states[:-1])
        for class_id, cols in self.parts:
            d_logits = d_member_logits[:, cols]
            np.matmul(d_logits, self.states[:, cols].T, grads.to_member[class_id])
            np.matmul(
                self.weights.to_member[class_id, :, :-1].T, d_logits, d_states[:, cols]
            )
        d_states += self.weights.to_class[:, :-1].T @ d_class_logits
        return _take_columns(d_states, self.places)


class _Softmax:
    """A column-wise softmax with one target row per column. Overwrites `logits` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        logits -= logits.max(axis=0)
        self.chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        self.chosen_logits = logits.take(self.chosen)
        self.powers = np.exp(logits, logits)
        self.sums = self.powers.sum(axis=0)

    def log_chances(self) -> np.ndarray:
        return self.chosen_logits - np.log(self.sums)

    def gradient(self) -> np.ndarray:
        self.powers *= 1 / self.sums
        self.powers.ravel()[self.chosen] -= 1
        return self.powers


def _take_columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select matrix columns by index, using `clip` because it is NumPy's fastest mode."""
    return matrix.take(indices, 1, mode="clip")
