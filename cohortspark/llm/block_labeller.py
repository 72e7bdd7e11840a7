"""A bidirectional LSTM in NumPy that labels a page's leaf blocks as content or boilerplate.

The design follows Leonhardt, Anand and Khosla (2020). Each block is represented by the sum of its
tag path embeddings, the mean embedding of its hashed words and a few dense features. One LSTM runs
forwards over the blocks and another backwards, so each label depends on the whole page.
"""

from collections.abc import Iterator

import numpy as np

from cohortspark.llm.batches import concat_ranges
from cohortspark.llm.block_features import (
    NUM_DENSE_FEATURES,
    PATH_BUCKETS,
    WORD_BUCKETS,
    Bags,
    Features,
    Paths,
)

PATH_SIZE, WORD_SIZE, STATE_SIZE = 16, 8, 32

# Model weights keyed by name, about 1.6 MB in total.
Weights = dict[str, np.ndarray]

# Limit on the padded size of a prediction batch: page count times blocks in the longest page.
_MAX_BATCH_CELLS = 8192
# Path tokens found in a smaller fraction of the training pages would only cause overfitting.
_MIN_PAGE_SHARE = 0.003


def fit(
    features: Features,
    labels: np.ndarray,
    epochs: int = 4,
    batch_pages: int = 24,
    seed: int = 0,
) -> Weights:
    """Train the model with Adam and cross-entropy loss. Content blocks have label 1."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments, second_moments = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    page_indices = np.flatnonzero(features.lengths)
    if not len(page_indices):
        raise ValueError("The training pages have no text")
    features = features.without_rare_steps(round(_MIN_PAGE_SHARE * len(page_indices)))
    batches = []
    for _ in range(epochs):
        # Batch pages of similar length together to reduce padding.
        order = page_indices[
            np.argsort(
                features.lengths[page_indices]
                * rng.uniform(0.8, 1.2, len(page_indices))
            )
        ]
        epoch_batches = np.array_split(order, -(-len(order) // batch_pages))
        batches += [
            epoch_batches[index] for index in rng.permutation(len(epoch_batches))
        ]
    for step, batch in enumerate(batches, 1):
        batch_features, block_indices = features.take(batch)
        learning_rate = 0.012 * min(1.0, 2.05 - 2 * step / len(batches))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in (
            ForwardPass(weights, batch_features, rng)
            .gradients(labels[block_indices])
            .items()
        ):
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return weights


def predict(weights: Weights, features: Features) -> np.ndarray:
    """Return the probability that each block is content. Pages are never split or truncated."""
    probabilities = np.zeros(len(features.measures), np.float32)
    for page_indices in _batch_by_length(features.lengths):
        batch_features, block_indices = features.take(page_indices)
        probabilities[block_indices] = ForwardPass(weights, batch_features).chances
    return probabilities


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize the weights. Embeddings start at zero, so unseen tokens have no effect."""
    input_size = PATH_SIZE + WORD_SIZE + NUM_DENSE_FEATURES
    bias = np.zeros((2, 1, 4 * STATE_SIZE))
    bias[..., STATE_SIZE : 2 * STATE_SIZE] = 1
    weights = {
        "paths": np.zeros((PATH_SIZE, PATH_BUCKETS)),
        "words": np.zeros((WORD_SIZE, WORD_BUCKETS)),
        "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * STATE_SIZE)),
        "recurrent": rng.normal(
            0, 0.5 * STATE_SIZE**-0.5, (2, STATE_SIZE, 4 * STATE_SIZE)
        ),
        "bias": bias,
        "output": rng.normal(0, STATE_SIZE**-0.5, (2, 1, STATE_SIZE)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of pages. Arrays are indexed by (time step, direction, page).

    Passing ``rng`` enables word embedding dropout for training.
    """

    def __init__(
        self,
        weights: Weights,
        features: Features,
        rng: np.random.Generator | None = None,
    ) -> None:
        self._weights, self._features = weights, features
        lengths = features.lengths
        dtype = weights["input"].dtype
        page_indices = np.repeat(np.arange(len(lengths)), lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        # Index of each block in both directions. Both sequences are padded at the end.
        self._at = (
            np.stack([positions, lengths[page_indices] - 1 - positions]),
            np.arange(2)[:, None],
            page_indices,
        )

        self._scales = np.ones(
            (len(page_indices), PATH_SIZE + WORD_SIZE + NUM_DENSE_FEATURES), dtype
        )
        word_scales = self._scales[:, PATH_SIZE : PATH_SIZE + WORD_SIZE]
        word_scales /= np.maximum(np.diff(features.words.offsets), 1)[:, None]
        if rng:
            word_scales *= rng.random((len(page_indices), 1)) < 0.6
        path_sums = _sum_paths(weights["paths"], features.paths)
        word_sums = _sum_bags(weights["words"], features.words)
        self._inputs = (
            np.hstack([path_sums, word_sums, features.measures], dtype=dtype)
            * self._scales
        )

        shape = lengths.max(), 2, len(lengths)
        self._gates = np.zeros((*shape, 4 * STATE_SIZE), dtype)
        self._gates[self._at] = self._inputs @ weights["input"] + weights["bias"]
        self._cells, self._states = np.zeros(
            (2, shape[0] + 1, *shape[1:], STATE_SIZE), dtype
        )
        for step, gates in enumerate(self._gates):
            gates += self._states[step] @ weights["recurrent"]
            gates[..., :-STATE_SIZE] = _sigmoid(gates[..., :-STATE_SIZE])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            np.tanh(candidate, out=candidate)
            self._cells[step + 1] = (
                forget_gate * self._cells[step] + input_gate * candidate
            )
            self._states[step + 1] = output_gate * np.tanh(self._cells[step + 1])
        self._outputs = self._states[1:][self._at]
        logits = (self._outputs * weights["output"]).sum(axis=(0, 2)) + weights[
            "output_bias"
        ]
        self.chances = _sigmoid(logits)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self._weights
        d_logits = ((self.chances - labels) / len(labels)).astype(self.chances.dtype)[
            :, None
        ]
        d_states = np.zeros_like(self._states[1:])
        d_gates = np.zeros_like(self._gates)
        d_states[self._at] = d_logits * weights["output"]
        d_state = d_cell = 0
        for step in reversed(range(len(d_gates))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[step]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[step]
            )
            cell_tanh = np.tanh(self._cells[step + 1])
            d_state = d_state + d_states[step]
            d_cell = d_cell + d_state * output_gate * (1 - cell_tanh * cell_tanh)
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_forget_gate[:] = (
                d_cell * self._cells[step] * forget_gate * (1 - forget_gate)
            )
            d_output_gate[:] = d_state * cell_tanh * output_gate * (1 - output_gate)
            d_candidate[:] = d_cell * input_gate * (1 - candidate * candidate)
            d_state = d_gates[step] @ weights["recurrent"].mT
            d_cell = d_cell * forget_gate

        d_blocks = d_gates[self._at]
        d_inputs = (d_blocks @ weights["input"].mT).sum(axis=0) * self._scales
        d_paths, d_words, _ = np.split(
            d_inputs, [PATH_SIZE, PATH_SIZE + WORD_SIZE], axis=1
        )
        return {
            "paths": _sum_paths_backward(d_paths, self._features.paths),
            "words": _sum_bags_backward(d_words, self._features.words, WORD_BUCKETS),
            "input": self._inputs.T @ d_blocks,
            "recurrent": self._states[self._at].mT @ d_blocks,
            "bias": d_blocks.sum(axis=1, keepdims=True),
            "output": (d_logits * self._outputs).sum(axis=1, keepdims=True),
            "output_bias": d_logits.sum(axis=0),
        }


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    page_indices = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(page_indices):
        batch, page_indices = np.split(
            page_indices, [max(1, _MAX_BATCH_CELLS // lengths[page_indices[0]])]
        )
        yield batch


def _sum_bags(embeddings: np.ndarray, bags: Bags) -> np.ndarray:
    sums = np.zeros((len(embeddings), len(bags.offsets) - 1), embeddings.dtype)
    non_empty = np.flatnonzero(np.diff(bags.offsets))
    ids = bags.ids.astype(np.intp)
    for total, dimension in zip(sums, embeddings):
        total[non_empty] = np.add.reduceat(dimension[ids], bags.offsets[non_empty])
    return sums.T


def _sum_bags_backward(d_sums: np.ndarray, bags: Bags, num_buckets: int) -> np.ndarray:
    sizes = np.diff(bags.offsets)
    ids = bags.ids.astype(np.intp)
    d_embeddings = [
        np.bincount(ids, np.repeat(dimension, sizes), num_buckets)
        for dimension in d_sums.T
    ]
    return np.array(d_embeddings, d_sums.dtype)


def _sum_paths(embeddings: np.ndarray, paths: Paths) -> np.ndarray:
    """Sum each block's path embeddings using a prefix sum of deltas at entry starts and ends."""
    (starts, ends), size = paths.ranges(), len(paths.offsets)
    deltas = [
        np.bincount(starts, dimension, size) - np.bincount(ends, dimension, size)
        for dimension in embeddings.take(paths.ids, axis=1)
    ]
    return np.cumsum(deltas, axis=1)[:, :-1].T.astype(embeddings.dtype)


def _sum_paths_backward(d_sums: np.ndarray, paths: Paths) -> np.ndarray:
    (starts, ends), ids = paths.ranges(), paths.ids.astype(np.intp)
    prefix_sums = np.pad(d_sums.T, [(0, 0), (1, 0)]).cumsum(axis=1, dtype=np.float64)
    d_embeddings = [
        np.bincount(ids, prefix[ends] - prefix[starts], PATH_BUCKETS)
        for prefix in prefix_sums
    ]
    return np.array(d_embeddings, d_sums.dtype)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., index * STATE_SIZE : (index + 1) * STATE_SIZE] for index in range(4)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
