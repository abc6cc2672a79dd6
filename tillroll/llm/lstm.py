"""A NumPy bidirectional LSTM for sequence labelling, trained with Adam."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
    sigmoid,
)

PATH_WIDTH, WORD_WIDTH, HIDDEN = 16, 4, 32
BATCH_SIZE = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
# The large vocabulary overfits easily, so the mean word embedding is scaled down to give layout features more weight.
WORD_SCALE = 0.2
# Sequences in a batch are padded to the longest one; this caps batch size times padded length.
MAX_STEPS_PER_BATCH = 8_000

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Bags:
    """Embedding bags, one per step. ``numbers`` holds row indices into an embedding table."""

    numbers: np.ndarray
    offsets: np.ndarray

    def take(self, steps: np.ndarray) -> "Bags":
        """Return the bags of the given steps."""
        sizes = self.offsets[steps + 1] - self.offsets[steps]
        return Bags(
            self.numbers[ranges(self.offsets[steps], sizes)], lengths_to_offsets(sizes)
        )

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Return the sum of the embeddings in each bag."""
        return segment_sums(table.take(self.numbers, axis=0), self.offsets)

    def gradient(self, table: np.ndarray, grad_sums: np.ndarray) -> np.ndarray:
        """Return the gradient of the embedding table, given the gradient of the bag sums."""
        bag_ids = offsets_to_segment_ids(self.offsets)
        return np.column_stack(
            [
                np.bincount(self.numbers, column[bag_ids], len(table))
                for column in grad_sums.T
            ]
        )


@dataclass(frozen=True)
class Sequences:
    """Variable-length sequences delimited by ``offsets``.

    Each step has a bag of ``paths``, a bag of ``words`` and a row of numeric features in ``measures``.
    """

    paths: Bags
    words: Bags
    measures: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> tuple["Sequences", np.ndarray]:
        """Return the selected sequences and the original indices of their steps."""
        lengths = np.diff(self.offsets)[indices]
        steps = ranges(self.offsets[indices], lengths)
        subset = Sequences(
            self.paths.take(steps),
            self.words.take(steps),
            self.measures[steps],
            lengths_to_offsets(lengths),
        )
        return subset, steps


def init_weights(
    num_paths: int, num_words: int, num_features: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights for the given vocabulary sizes and feature count. Axis 0 of LSTM weights is the direction."""
    input_dim = PATH_WIDTH + WORD_WIDTH + num_features
    weights = {
        "paths": rng.normal(0, 0.05, (num_paths, PATH_WIDTH)),
        "words": np.zeros((num_words, WORD_WIDTH)),
        "input": rng.normal(0, input_dim**-0.5, (2, input_dim, 4 * HIDDEN)),
        "recurrent": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
        "gate_bias": np.tile(np.repeat([0, 1, 0, 0], HIDDEN), (2, 1, 1)),
        "output": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch. Computes per-step ``logits`` and keeps the activations for backpropagation.

    The recurrent arrays are indexed by (time, direction, sequence). Both directions are padded at the end.
    """

    def __init__(self, weights: Weights, batch: Sequences):
        self.weights, self.batch = weights, batch
        self.word_shares = (
            WORD_SCALE
            / np.maximum(np.diff(batch.words.offsets), 1).astype(np.float32)[:, None]
        )
        embeddings = (
            batch.paths.sums(weights["paths"]),
            batch.words.sums(weights["words"]) * self.word_shares,
        )
        self.inputs = np.hstack((*embeddings, batch.measures))

        sequence_ids = offsets_to_segment_ids(batch.offsets)
        lengths = np.diff(batch.offsets)
        timesteps = np.arange(len(sequence_ids)) - batch.offsets[sequence_ids]
        self.places = (
            np.stack((timesteps, lengths[sequence_ids] - 1 - timesteps)),
            np.arange(2)[:, None],
            sequence_ids,
        )
        self.gates = np.zeros(
            (lengths.max(initial=0), 2, len(lengths), 4 * HIDDEN), self.inputs.dtype
        )
        self.gates[self.places] = self.inputs @ weights["input"] + weights["gate_bias"]
        self.cells, self.states = np.zeros(
            (2, len(self.gates) + 1, 2, len(lengths), HIDDEN), self.inputs.dtype
        )
        for t, gates in enumerate(self.gates):
            gates += self.states[t] @ weights["recurrent"]
            gates[..., :-HIDDEN], gates[..., -HIDDEN:] = sigmoid(
                gates[..., :-HIDDEN]
            ), np.tanh(gates[..., -HIDDEN:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            self.cells[t + 1] = forget_gate * self.cells[t] + input_gate * candidate
            self.states[t + 1] = output_gate * np.tanh(self.cells[t + 1])
        self.outputs = self.states[1:][self.places]
        self.logits = (
            np.einsum("dsh,dh->s", self.outputs, weights["output"])
            + weights["output_bias"]
        )

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Compute the weight gradients by backpropagation through time."""
        weights = self.weights
        grad_states = np.zeros_like(self.states)
        grad_gates = np.zeros_like(self.gates)
        grad_states[1:][self.places] = grad_logits[:, None] * weights["output"][:, None]
        grad_cell = np.zeros_like(self.cells[0])
        tanh_cells = np.tanh(self.cells[1:])
        gate_derivatives = self.gates * (1 - self.gates)
        gate_derivatives[..., -HIDDEN:] = 1 - self.gates[..., -HIDDEN:] ** 2
        for t in reversed(range(len(self.gates))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self.gates[t]
            )
            grad_cell += grad_states[t + 1] * output_gate * (1 - tanh_cells[t] ** 2)
            grad_activations = (
                grad_cell * candidate,
                grad_cell * self.cells[t],
                grad_states[t + 1] * tanh_cells[t],
                grad_cell * input_gate,
            )
            grad_gates[t] = (
                np.concatenate(grad_activations, axis=-1) * gate_derivatives[t]
            )
            grad_states[t] += grad_gates[t] @ weights["recurrent"].mT
            grad_cell *= forget_gate

        grad_gates = grad_gates[self.places]
        grad_inputs = (grad_gates @ weights["input"].mT).sum(axis=0)
        grad_paths, grad_words, _ = np.hsplit(
            grad_inputs, [PATH_WIDTH, PATH_WIDTH + WORD_WIDTH]
        )
        return {
            "paths": self.batch.paths.gradient(weights["paths"], grad_paths),
            "words": self.batch.words.gradient(
                weights["words"], grad_words * self.word_shares
            ),
            "input": self.inputs.T @ grad_gates,
            "recurrent": self.states[self.places].mT @ grad_gates,
            "gate_bias": grad_gates.sum(axis=1, keepdims=True),
            "output": grad_logits @ self.outputs,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + HIDDEN] for start in range(0, 4 * HIDDEN, HIDDEN)
    ]


def predict(weights: Weights, sequences: Sequences) -> np.ndarray:
    """Return the probability of a positive label at each step. Sequences are never truncated or split."""
    lengths = np.diff(sequences.offsets)
    probabilities = np.zeros(len(sequences.measures))
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        indices, pending = np.split(
            pending, [max(1, MAX_STEPS_PER_BATCH // lengths[pending[0]])]
        )
        batch, steps = sequences.take(indices)
        probabilities[steps] = sigmoid(ForwardPass(weights, batch).logits)
    return probabilities


def train(
    weights: Weights,
    sequences: Sequences,
    labels: np.ndarray,
    epochs: int,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place to minimize log loss, with length-bucketed batches and linear learning rate decay."""
    length_order = np.argsort(np.diff(sequences.offsets), kind="stable")
    batches = [
        sequences.take(indices)
        for indices in _split_into_chunks(length_order, BATCH_SIZE)
    ]
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for iteration, batch_index in enumerate(batch_order, 1):
        batch, steps = batches[batch_index]
        forward = ForwardPass(weights, batch)
        learning_rate = LEARNING_RATE * (1 - (iteration - 1) / len(batch_order))
        for name, gradient in forward.gradients(
            (sigmoid(forward.logits) - labels[steps]) / max(len(steps), 1)
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            update = (
                first_moments[name]
                / (1 - 0.9**iteration)
                / (np.sqrt(second_moments[name] / (1 - 0.99**iteration)) + 1e-5)
            )
            weights[name] -= learning_rate * (update + WEIGHT_DECAY * weights[name])


def _split_into_chunks(values: Sequence, size: int) -> list:
    return [values[start : start + size] for start in range(0, len(values), size)]
