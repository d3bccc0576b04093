"""A GRU language model over a fixed set of symbols, implemented in NumPy.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). The output is
factored as P(class | state) * P(symbol | class, state), so a token costs two small softmaxes instead of one over all
symbols; see Mikolov et al., "Extensions of Recurrent Neural Network Language Model" (2011).

Symbol 0 marks the end of a document. It is also the input used to predict the first token, from a zero hidden state.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

END_SYMBOL = 0
# Gradients flow back through this many tokens. The hidden state is carried over between windows.
BPTT_STEPS = 16
# Training input is split into up to this many parallel streams, each of at least TOKENS_PER_STREAM tokens.
MAX_STREAMS = 1024
TOKENS_PER_STREAM = 1024
# Approximate number of hidden states per output layer batch during scoring.
SCORED_AT_ONCE = 1 << 15


def frequency_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Return class boundaries with roughly equal sums of sqrt(count), so that frequent symbols get small classes."""
    cumulative_mass = np.cumsum(np.sqrt(counts + 1.0))
    return np.unique(
        [
            0,
            *np.searchsorted(
                cumulative_mass, np.arange(1, classes) * cumulative_mass[-1] / classes
            ),
            len(counts),
        ]
    )


def _softmax(
    weights: np.ndarray, states: np.ndarray, targets: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log probability of each state's target, and the full distribution over the rows of ``weights``."""
    logits = weights @ states.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(states))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / totals
    return target_logits - np.log(totals), logits


class GRUNetwork:
    """A GRU whose weights are views of the flat vector ``values``. Hidden states have one column per stream."""

    def __init__(
        self, class_bounds: np.ndarray, width: int, values: np.ndarray | None = None
    ):
        self.class_bounds = class_bounds
        self.width = width
        num_symbols = class_bounds[-1]
        num_classes = len(class_bounds) - 1
        self.class_of = np.repeat(
            np.arange(num_classes, dtype=np.uint16), np.diff(class_bounds)
        )
        # Cell rows hold the update gate, reset gate and candidate. The last column of each output layer is its bias.
        cell_shapes = [(3 * width, width), (3 * width, width), (3 * width, 1)]
        shapes = [
            (num_symbols, width),
            *cell_shapes,
            (num_classes, width + 1),
            (num_symbols, width + 1),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.values = (
            np.zeros(ends[-1], np.float32)
            if values is None
            else values.astype(np.float32)
        )
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.values, ends[:-1]), shapes)
        ]
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.bias,
            self.to_class,
            self.to_symbol,
        ) = views

    def __reduce__(self):
        return GRUNetwork, (self.class_bounds, self.width, self.values)

    def with_values(self, values: np.ndarray | None) -> GRUNetwork:
        return GRUNetwork(self.class_bounds, self.width, values)

    @classmethod
    def initial(
        cls, counts: np.ndarray, classes: int, width: int, seed: int
    ) -> GRUNetwork:
        """Initialize a network that predicts the smoothed unigram distribution of ``counts`` for any context."""
        network = cls(frequency_classes(counts, classes), width)
        rng = np.random.default_rng(seed)
        for weights, std in (
            (network.embedding, 0.1),
            (network.from_input, width**-0.5),
            (network.from_state, 0.1),
        ):
            weights[:] = rng.normal(0, std, weights.shape)
        network.to_symbol[:, -1] = np.log(counts + 1.0)
        network.to_class[:, -1] = np.log(
            np.add.reduceat(counts + 1.0, network.class_bounds[:-1])
        )
        return network

    def step(
        self, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the next hidden state and the intermediate values needed for the backward pass."""
        gate_rows = 2 * self.width
        input_proj = self.from_input @ embedded.T + self.bias
        state_proj = self.from_state @ state
        gates = 0.5 + 0.5 * np.tanh(input_proj[:gate_rows] + state_proj[:gate_rows])
        update = gates[: self.width]
        reset = gates[self.width :]
        candidate = np.tanh(input_proj[gate_rows:] + reset * state_proj[gate_rows:])
        return state + update * (candidate - state), (
            state,
            gates,
            candidate,
            state_proj[gate_rows:],
        )

    def output(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: GRUNetwork | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities.

        If ``gradient`` is given, accumulate into it and also return the loss gradient with respect to ``states``.
        """
        classes = self.class_of.take(targets)
        order = np.argsort(classes, kind="stable")
        hidden = np.ones((len(targets), self.width + 1), np.float32)
        hidden[:, :-1] = states.T
        hidden = hidden.take(order, axis=0)
        targets = targets.take(order)
        log_probs = np.zeros(len(hidden), np.float32)
        d_hidden = np.zeros_like(hidden) if gradient else None
        offsets = np.searchsorted(
            classes.take(order), np.arange(len(self.class_bounds))
        )
        for class_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            if start == stop:
                continue
            class_hidden = hidden[start:stop]
            members = slice(*self.class_bounds[class_idx : class_idx + 2])
            member_idx = targets[start:stop] - members.start
            class_log_probs, class_error = _softmax(
                self.to_class, class_hidden, class_idx
            )
            member_log_probs, member_error = _softmax(
                self.to_symbol[members], class_hidden, member_idx
            )
            log_probs[start:stop] = class_log_probs + member_log_probs
            if gradient:
                class_error[class_idx] -= 1
                member_error[member_idx, np.arange(len(class_hidden))] -= 1
                gradient.to_class += class_error @ class_hidden
                gradient.to_symbol[members] += member_error @ class_hidden
                d_hidden[start:stop] = (
                    class_error.T @ self.to_class
                    + member_error.T @ self.to_symbol[members]
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs.take(inverse_order), (
            d_hidden.take(inverse_order, axis=0)[:, :-1].T if gradient else None
        )

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, GRUNetwork, np.ndarray]:
        """Return the summed loss, its gradient and the final state for a window of (steps, streams) symbols."""
        embedded = self.embedding.take(inputs, axis=0)
        within_document = (inputs != END_SYMBOL).astype(np.float32)
        states, caches = [], []
        for step in range(len(inputs)):
            state, cache = self.step(embedded[step], state * within_document[step])
            states.append(state)
            caches.append(cache)

        gradient = self.with_values(None)
        log_probs, d_output = self.output(np.hstack(states), targets.ravel(), gradient)
        d_output = np.ascontiguousarray(d_output).reshape(self.width, *inputs.shape)
        d_embedded, d_state = np.empty_like(d_output), 0
        for step in reversed(range(len(inputs))):
            prev_state, gates, candidate, state_proj = caches[step]
            update = gates[: self.width]
            reset = gates[self.width :]
            d_state = d_state + d_output[:, step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_proj = np.vstack(
                [
                    d_state * (candidate - prev_state),
                    d_candidate * state_proj,
                    d_candidate,
                ]
            )
            d_proj[: len(gates)] *= 2 * gates * (1 - gates)
            gradient.from_input += d_proj @ embedded[step]
            gradient.bias += d_proj.sum(axis=1, keepdims=True)
            d_embedded[:, step] = self.from_input.T @ d_proj
            d_proj[len(gates) :] *= reset
            gradient.from_state += d_proj @ prev_state.T
            d_state = (
                d_state * (1 - update) + self.from_state.T @ d_proj
            ) * within_document[step]
        for column, values in enumerate(d_embedded):
            gradient.embedding[:, column] = np.bincount(
                inputs.ravel(), values.ravel(), len(self.embedding)
            )
        return -float(log_probs.sum(dtype=np.float64)), gradient, state

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, which must include its end symbol.

        Documents are batched, longest first. Only the current window's states are buffered, and the last is carried
        into the next window, so state memory doesn't grow with document length. Documents are scored independently.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max())
        ).tolist()
        totals = np.zeros(len(order))
        state = np.zeros((self.width, len(order)), np.float32)
        inputs, window, num_buffered = np.full(len(order), END_SYMBOL), [], 0
        for step, batch_size in enumerate(batch_sizes):
            state, _ = self.step(
                self.embedding.take(inputs[:batch_size], axis=0), state[:, :batch_size]
            )
            inputs = symbols.take(starts[:batch_size] + step)
            window.append((state, inputs, order[:batch_size]))
            num_buffered += batch_size
            if num_buffered >= SCORED_AT_ONCE or step == len(batch_sizes) - 1:
                states, targets, doc_indices = (
                    np.concatenate(part, axis=-1) for part in zip(*window)
                )
                totals += np.bincount(
                    doc_indices, self.output(states, targets)[0], len(totals)
                )
                window, num_buffered = [], 0
        return totals


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and the Adam optimizer."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, network: GRUNetwork, learning_rate: float):
        self.network = network.with_values(network.values)
        self.learning_rate = learning_rate
        self.tokens = self._updates = 0
        self._mean = np.zeros_like(network.values)
        self._square = np.zeros_like(network.values)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over whole, concatenated documents. The last stream is padded by wrapping around."""
        num_streams = min(max(len(symbols) // TOKENS_PER_STREAM, 1), MAX_STREAMS)
        num_steps = -(-len(symbols) // num_streams)
        inputs, targets = (
            np.resize(seq, (num_streams, num_steps)).T
            for seq in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.width, num_streams), np.float32)
        for start in range(0, num_steps, BPTT_STEPS):
            window = [
                np.ascontiguousarray(seq[start : start + BPTT_STEPS], np.int64)
                for seq in (inputs, targets)
            ]
            _, gradient, state = self.network.backpropagate(*window, state)
            self._update(gradient.values)
        self.tokens += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - self.SQUARE_DECAY**self._updates) / (
            1 - self.MEAN_DECAY**self._updates
        )
        # A large epsilon keeps updates small for rare symbols, to avoid overfitting them.
        self.network.values -= (
            self.learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 0.1)
        )
