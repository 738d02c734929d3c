"""A GRU language model that predicts the next symbol, for use inside Spark tasks.

The cell follows Cho et al. (2014), with an algebraic sigmoid. The output is a class-factored
softmax, as in Goodman, "Classes for fast maximum entropy training" (2001): it predicts a class,
then a symbol within it. Hidden states have one column per sequence in the batch, so that every gate
is a contiguous block.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from types import SimpleNamespace

import numpy as np

from loanloom.llm.batches import lengths_to_offsets

# Marks the end of a document. As an input, it resets the hidden state for the next document.
END_TOKEN = 0

_WINDOW_STEPS = 16
_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 128
_SCORING_LANES, _SCORING_WINDOW = 1 << 10, 1 << 14
# Hidden states lie in [-1, 1], so these bounds on the output weights prevent softmax overflow.
_MOST_FROM_STATE, _MOST_FROM_BIAS = 50.0, 28.0


@dataclass(frozen=True)
class Gru:
    """The network architecture. Weights are one flat vector, which tasks train and Spark averages.

    Class c contains the symbols in ``range(class_starts[c], class_starts[c + 1])``.
    """

    class_starts: np.ndarray
    hidden: int
    embedding: int

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, hidden: int, embedding: int, classes: int
    ) -> "Gru":
        """Build a model whose classes have equal sums of square-root symbol counts.

        This puts frequent symbols in small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(counts))
        _, starts = np.unique(
            np.ceil(cumulative_mass / cumulative_mass[-1] * classes), return_index=True
        )
        return cls(
            np.union1d(starts, [END_TOKEN + 1, END_TOKEN + 2, len(counts)]),
            hidden,
            embedding,
        )

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return weights that predict the unigram distribution of ``counts`` in any context."""
        rng = np.random.default_rng(0)
        weights = np.zeros(sum(map(prod, self._shapes().values())), np.float32)
        params = self._parts(weights)
        for matrix in (params.embedding, params.gates, params.proposal):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Initialize the update gate biases to retain state over a range of time scales.
        params.gates[self.hidden :, -1] = np.linspace(-0.5, 4, self.hidden)
        class_counts = np.add.reduceat(counts, self.class_starts[:-1])
        within_class_probs = counts / np.repeat(
            class_counts, np.diff(self.class_starts)
        )
        params.output[:, -1] = np.log(
            np.concatenate([within_class_probs, class_counts / counts.sum()])
        )
        return weights

    def train(self, weights: np.ndarray, symbols: np.ndarray, rate: float) -> None:
        """Train in place for one epoch on concatenated documents, using truncated BPTT and RMSprop."""
        batch_size = np.clip(
            len(symbols) // (_WINDOW_STEPS * _MIN_UPDATES), 1, _MAX_BATCH_SIZE
        )
        # The last sequence wraps around to the beginning, so that no symbol is dropped.
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs = np.resize(np.roll(symbols, 1), shape).T
        targets = np.resize(symbols, shape).T
        state = np.zeros((self.hidden, batch_size), weights.dtype)
        mean_square = np.zeros_like(weights)
        output_weights = self._parts(weights).output
        limits = np.append(
            np.full(self.hidden, _MOST_FROM_STATE / self.hidden), _MOST_FROM_BIAS
        )
        limits = np.tile(limits.astype(weights.dtype), (len(output_weights), 1))
        for iteration, start in enumerate(range(0, len(targets), _WINDOW_STEPS), 1):
            window = slice(start, start + _WINDOW_STEPS)
            _, gradient, state = self.backpropagate(
                weights, inputs[window], targets[window], state
            )
            mean_square += max(0.02, 1 / iteration) * (
                gradient * gradient - mean_square
            )
            step_size = rate * min(iteration / 10, 1 - start / len(targets))
            weights -= step_size * gradient / (np.sqrt(mean_square) + 0.1)
            np.minimum(np.maximum(output_weights, -limits), limits, out=output_weights)

    def backpropagate(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for one (steps, batch size) window."""
        gradient = np.zeros_like(weights)
        params = self._parts(weights)
        grads = self._parts(gradient)
        size = self.hidden
        tape = []
        states = np.ones((*inputs.shape, size + 1), weights.dtype)
        for step, symbols in enumerate(inputs):
            state_mask = (symbols != END_TOKEN).astype(weights.dtype)
            state, activations = self._cell(params, symbols, state * state_mask)
            states[step, :, :size] = state.T
            tape.append((state_mask, *activations))
        log_probs, d_outputs = self._output(
            params, states.reshape(-1, size + 1), targets.ravel(), grads
        )

        d_outputs = d_outputs.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_embeddings = np.empty((*inputs.shape, self.embedding), weights.dtype)
        for step in reversed(range(len(tape))):
            state_mask, stacked, gates, candidate = tape[step]
            d_state += d_outputs[step, :, :size].T
            prev_state = stacked[:size]
            d_carry = d_state * gates[size:]
            d_candidate = (d_state - d_carry) * _isru_derivative(candidate)
            grads.proposal += d_candidate @ stacked[size:].T
            d_candidate_in = params.proposal.T @ d_candidate
            d_gates = 0.5 * _isru_derivative(2 * gates - 1)
            d_gates[:size] *= d_candidate_in[-size:] * prev_state
            d_gates[size:] *= d_state * (prev_state - candidate)
            grads.gates += d_gates @ stacked[:-size].T
            d_gates_in = params.gates.T @ d_gates
            d_embeddings[step] = (
                d_gates_in[size:-1] + d_candidate_in[: self.embedding]
            ).T
            d_state = (
                d_carry + d_gates_in[:size] + d_candidate_in[-size:] * gates[:size]
            ) * state_mask
        flat_indices = inputs[..., None].astype(np.intp) * self.embedding + np.arange(
            self.embedding
        )
        np.add.at(
            grads.embedding.reshape(-1), flat_indices.ravel(), d_embeddings.ravel()
        )
        return -log_probs.sum(), gradient, state

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each document. Each must end with ``END_TOKEN``.

        Documents are batched longest first, and each keeps its hidden state across windows.
        """
        params = self._parts(weights)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(order))
        for start in range(0, len(order), _SCORING_LANES):
            batch = order[start : start + _SCORING_LANES]
            totals[batch] = self._score_lanes(
                params, symbols, offsets[batch], lengths[batch]
            )
        return totals

    def _score_lanes(
        self,
        params: SimpleNamespace,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        state = np.zeros((self.hidden, len(starts)), params.gates.dtype)
        totals = np.zeros(len(starts))
        _, window_starts = np.unique(
            np.cumsum(batch_sizes) // _SCORING_WINDOW, return_index=True
        )
        for steps in np.split(np.arange(len(batch_sizes)), window_starts[1:]):
            bounds = lengths_to_offsets(batch_sizes[steps])
            doc_indices = np.arange(bounds[-1]) - np.repeat(
                bounds[:-1], batch_sizes[steps]
            )
            positions = starts[doc_indices] + np.repeat(steps, batch_sizes[steps])
            inputs = symbols[positions - 1]
            states = np.ones((len(positions), self.hidden + 1), state.dtype)
            for low, high in pairwise(bounds.tolist()):
                state, _ = self._cell(params, inputs[low:high], state[:, : high - low])
                states[low:high, :-1] = state.T
            totals += np.bincount(
                doc_indices,
                self._output(params, states, symbols[positions])[0],
                len(totals),
            )
        return totals

    def _cell(
        self, params: SimpleNamespace, symbols: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the next hidden state and the activations needed for backpropagation.

        ``stacked`` holds the state, the input embedding, a 1 for the biases and the state after the
        reset gate. The gates read all but the last of these, and the candidate all but the first.
        """
        size = self.hidden
        stacked = np.empty((2 * size + self.embedding + 1, len(symbols)), state.dtype)
        stacked[:size], stacked[-size - 1] = state, 1
        stacked[size : -size - 1] = params.embedding.take(symbols, axis=0).T
        gates = 0.5 + 0.5 * _isru(params.gates @ stacked[:-size])
        np.multiply(gates[:size], stacked[:size], out=stacked[-size:])
        candidate = _isru(params.proposal @ stacked[size:])
        return candidate + gates[size:] * (stacked[:size] - candidate), (
            stacked,
            gates,
            candidate,
        )

    def _output(
        self,
        params: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, if ``grads`` is given, the state gradients.

        The gradient of the output weights is accumulated into ``grads`` in place.
        """
        log_probs = np.zeros(len(targets))
        # Sort by target so that the states of each class are contiguous.
        order = np.argsort(targets, kind="stable")
        states, targets = states.take(order, axis=0), targets[order]
        bounds = np.searchsorted(targets, self.class_starts)
        vocab_size = self.class_starts[-1]
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

        def apply_softmax(
            output_rows: slice, state_rows: slice, labels: np.ndarray
        ) -> np.ndarray | None:
            inputs = states[state_rows]
            label_indices = labels * len(labels) + np.arange(len(labels))
            scores = params.output[output_rows] @ inputs.T
            label_logits = scores.take(label_indices)
            normalizer = np.exp(scores, out=scores).sum(axis=0)
            log_probs[state_rows] += label_logits - np.log(normalizer)
            if not grads:
                return None
            scores *= 1 / normalizer
            scores.reshape(-1)[label_indices] -= 1
            grads.output[output_rows] += scores @ inputs
            return scores.T @ params.output[output_rows]

        d_states = apply_softmax(slice(vocab_size, None), slice(None), classes)
        for (low, high), (start, end) in zip(
            pairwise(self.class_starts), pairwise(bounds)
        ):
            if high - low > 1 and start < end:
                d_within_class = apply_softmax(
                    slice(low, high), slice(start, end), targets[start:end] - low
                )
                if grads:
                    d_states[start:end] += d_within_class
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], grads and d_states.take(inverse_order, axis=0)

    def _shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix.

        Gate rows are reset, then update. Output rows are the symbols, then the classes.
        """
        vocab_size = int(self.class_starts[-1])
        input_size = self.hidden + self.embedding + 1
        return {
            "embedding": (vocab_size, self.embedding),
            "gates": (2 * self.hidden, input_size),
            "proposal": (self.hidden, input_size),
            "output": (vocab_size + len(self.class_starts) - 1, self.hidden + 1),
        }

    def _parts(self, weights: np.ndarray) -> SimpleNamespace:
        """Return named matrix views into the flat weight vector."""
        shapes = self._shapes()
        chunks = np.split(
            weights,
            lengths_to_offsets([prod(shape) for shape in shapes.values()])[1:-1],
        )
        return SimpleNamespace(
            **{name: chunk.reshape(shapes[name]) for name, chunk in zip(shapes, chunks)}
        )


def _isru(x: np.ndarray) -> np.ndarray:
    """Compute x / sqrt(1 + x^2) in place: a tanh-like activation that needs no exponential."""
    scale = x * x
    scale += 1
    x /= np.sqrt(scale, out=scale)
    return x


def _isru_derivative(activation: np.ndarray) -> np.ndarray:
    complement = np.abs(1 - activation * activation)
    return complement * np.sqrt(complement)
