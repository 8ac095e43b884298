"""A gated recurrent unit (GRU) network with a class-factored softmax, run inside each training or scoring task.

Token IDs are assigned in descending frequency order and grouped into classes of ``CLASS_SIZE``. A token's
probability is P(class) * P(token | class), so a step costs two small softmaxes instead of one over the full
vocabulary. All remaining words map to ``RARE_TOKEN``. Because that token and the first class make up most of any
text, the model first predicts one of three *tiers*: the first class, the tail classes, or ``RARE_TOKEN``. Only
tokens in the tail classes then need both softmaxes.
"""

import math
from typing import NamedTuple

import numpy as np

from hopboard.llm.words import expand_group_indices, sizes_to_offsets, split_by_size

EMBEDDING_SIZE = 16
HIDDEN_SIZE = 24
# The first class plus 64 tail classes, a width that fills the CPU's SIMD registers.
NUM_CLASSES = 65
CLASS_SIZE = 64
RARE_TOKEN = NUM_CLASSES * CLASS_SIZE
# The start-of-sequence input. It also resets the hidden state.
START_TOKEN = RARE_TOKEN + 1

# Backpropagation is truncated to this many tokens. The hidden state carries over between windows.
WINDOW = 32
# Maximum number of parallel sequences. Training uses fewer if a full batch would give too few updates.
MAX_BATCH_SIZE = 384
MIN_UPDATES = 128
LEARNING_RATE = 0.01
MAX_GRADIENT_NORM = 1.0
TOKENS_SCORED_AT_ONCE = 32768
# The output layer processes this many tokens at a time, so that their logits stay in the CPU cache.
ROWS_IN_CACHE = 2048
# The bias that masks unused token IDs when the vocabulary is small.
MASKED_LOGIT = -40.0
# Coefficients (a, b) such that 1 + f / (a + b f^2 - f / 2) approximates 2^f to within 5e-7 for f in [-0.5, 0.5].
_EXP2_COEFFICIENTS = 1.442704055, 0.057618075
# Adding this in float32 rounds a value to an integer, which ends up in the low mantissa bits.
_ROUNDING_BIAS = 1.5 * 2**23


class Weights(NamedTuple):
    """Named views into a flat parameter vector. Inputs and states get a trailing 1 for the bias term."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_tier: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray

    @classmethod
    def over(cls, vector: np.ndarray) -> "Weights":
        return cls(
            *(
                vector[start:end].reshape(shape)
                for start, end, shape in zip(
                    _PARAMETER_OFFSETS, _PARAMETER_OFFSETS[1:], _PARAMETER_SHAPES
                )
            )
        )


_PARAMETER_SHAPES = [
    (START_TOKEN + 1, EMBEDDING_SIZE),
    (3 * HIDDEN_SIZE, EMBEDDING_SIZE + 1),
    (3 * HIDDEN_SIZE, HIDDEN_SIZE),
    (3, HIDDEN_SIZE + 1),
    (HIDDEN_SIZE + 1, NUM_CLASSES - 1),
    (NUM_CLASSES, HIDDEN_SIZE + 1, CLASS_SIZE),
]
_CLASS_IDS = np.arange(NUM_CLASSES + 1, dtype=np.int16)
_PARAMETER_OFFSETS = sizes_to_offsets(
    [math.prod(shape) for shape in _PARAMETER_SHAPES]
).tolist()


def init_parameters(
    frequent_counts: np.ndarray, rare: float, seed: int = 0
) -> np.ndarray:
    """Initialize the network as a unigram model with probabilities proportional to ``frequent_counts`` and ``rare``."""
    parameters = np.zeros(_PARAMETER_OFFSETS[-1], np.float32)
    rng = np.random.default_rng(seed)
    weights = Weights.over(parameters)
    for matrix in (weights.embedding, weights.from_input, weights.from_state):
        matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
    member_counts = np.pad(
        frequent_counts.astype(float), (0, RARE_TOKEN - len(frequent_counts))
    ).reshape(-1, CLASS_SIZE)
    tier_counts = np.array([member_counts[0].sum(), member_counts[1:].sum(), rare])
    output_biases = (
        weights.to_tier[:, -1],
        weights.to_class[-1],
        weights.to_member[:, -1],
    )
    for biases, counts in zip(
        output_biases, (tier_counts, member_counts[1:].sum(axis=1), member_counts)
    ):
        probs = counts / counts.sum(axis=-1, keepdims=True).clip(min=1)
        biases[:] = np.log(probs.clip(min=math.exp(MASKED_LOGIT)))
    return parameters


def _embeddings_with_bias(weights: Weights) -> np.ndarray:
    return np.pad(weights.embedding, [(0, 0), (0, 1)], constant_values=1)


def _apply_isru(values: np.ndarray) -> np.ndarray:
    """Apply the ISRU activation x / sqrt(1 + x^2) in place, a much cheaper alternative to tanh. Returns the divisor."""
    divisor = np.square(values)
    divisor += 1
    values /= np.sqrt(divisor, out=divisor)
    return divisor


def _backprop_isru(grad: np.ndarray, divisor: np.ndarray) -> None:
    divisor_cubed = np.square(divisor)
    divisor_cubed *= divisor
    grad /= divisor_cubed


def _forward_step(
    weights: Weights, embedded: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one GRU step, pairing each column of ``state`` with a row of ``embedded``.

    Returns the new state and the activations needed for the backward pass.
    """
    input_proj = weights.from_input @ embedded.T
    hidden_proj = weights.from_state @ state
    gates = input_proj[: 2 * HIDDEN_SIZE]
    candidate = input_proj[2 * HIDDEN_SIZE :]
    recurrent_term = hidden_proj[2 * HIDDEN_SIZE :]
    gates += hidden_proj[: 2 * HIDDEN_SIZE]
    gate_divisor = _apply_isru(gates)
    gates += 1
    gates *= 0.5
    update_gate = gates[:HIDDEN_SIZE]
    reset_gate = gates[HIDDEN_SIZE:]
    candidate += reset_gate * recurrent_term
    candidate_divisor = _apply_isru(candidate)
    state_diff = np.subtract(state, candidate, out=hidden_proj[:HIDDEN_SIZE])
    next_state = update_gate * state_diff
    next_state += candidate
    return (
        next_state,
        update_gate,
        state_diff,
        reset_gate,
        recurrent_term,
        gate_divisor,
        candidate_divisor,
    )


def exp_in_place(values: np.ndarray) -> np.ndarray:
    """Compute ``np.exp`` in place for values up to 80. Float32 results are clamped to at least 2^-100.

    On some CPUs NumPy falls back to a scalar exp, which is slower than this vectorized approximation.
    """
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    values *= math.log2(math.e)
    if values.min(initial=0) < -100:
        values.clip(min=-100, out=values)
    rounded = values + _ROUNDING_BIAS
    divisor = rounded - _ROUNDING_BIAS
    values -= divisor
    np.multiply(values, _EXP2_COEFFICIENTS[1], out=divisor)
    divisor -= 0.5
    divisor *= values
    divisor += _EXP2_COEFFICIENTS[0]
    values /= divisor
    values += 1
    # Add the integer part of the power directly to the float's exponent bits.
    exponents = rounded.view(np.int32)
    bits = values.view(np.int32)
    exponents <<= 23
    bits += exponents
    return values


def _softmax_log_probs(
    logits: np.ndarray, targets: np.ndarray, training: bool
) -> np.ndarray:
    """Return each row's target log probability. If ``training``, store the cross-entropy gradient in ``logits``."""
    flat_indices = np.arange(len(targets)) * logits.shape[1] + targets
    if logits.max(initial=0) > 60:
        logits -= logits.max(axis=1, keepdims=True)
    target_logits = logits.take(flat_indices)
    sum_exp = exp_in_place(logits) @ np.ones(logits.shape[1], logits.dtype)
    if training:
        logits *= (1 / sum_exp)[:, None]
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp)


def _frequent_token_log_probs(
    weights: Weights, states: np.ndarray, targets: np.ndarray, gradient: Weights | None
) -> np.ndarray:
    """Return the log probabilities of frequent ``targets`` within their tier. Targets must be sorted ascending.

    If ``gradient`` is given, accumulate into it and overwrite ``states`` with the state gradients.
    """
    classes, members = np.divmod(targets, CLASS_SIZE)
    offsets = np.searchsorted(classes, _CLASS_IDS).tolist()
    class_slices = [
        (class_id, slice(start, end))
        for class_id, (start, end) in enumerate(zip(offsets, offsets[1:]))
        if start < end
    ]
    tail_rows = slice(offsets[1], None)
    class_logits = states[tail_rows] @ weights.to_class
    member_logits = np.empty((len(states), CLASS_SIZE), states.dtype)
    for class_id, rows in class_slices:
        np.dot(states[rows], weights.to_member[class_id], out=member_logits[rows])
    log_probs = _softmax_log_probs(member_logits, members, gradient is not None)
    log_probs[tail_rows] += _softmax_log_probs(
        class_logits, classes[tail_rows] - 1, gradient is not None
    )

    if gradient is not None:
        gradient.to_class[:] += states[tail_rows].T @ class_logits
        for class_id, rows in class_slices:
            gradient.to_member[class_id] += np.dot(states[rows].T, member_logits[rows])
            np.dot(member_logits[rows], weights.to_member[class_id].T, out=states[rows])
        states[tail_rows] += class_logits @ weights.to_class.T.copy()
    return log_probs


def _output_log_probs(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability given its row of ``states``, plus state gradients if ``gradient`` is set."""
    is_rare = targets == RARE_TOKEN
    tier_logits = weights.to_tier @ states.T
    grad_states = None
    flat_indices = ((targets >= CLASS_SIZE).astype(np.int64) + is_rare) * len(
        targets
    ) + np.arange(len(targets))
    tier_logits -= tier_logits.max(axis=0)
    log_probs = tier_logits.take(flat_indices)
    sum_exp = exp_in_place(tier_logits).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if gradient is not None:
        tier_logits /= sum_exp
        tier_logits.reshape(-1)[flat_indices] -= 1
        gradient.to_tier[:] += tier_logits @ states
        grad_states = tier_logits.T @ weights.to_tier

    frequent_rows = np.argsort(targets.astype(np.int16), kind="stable")[
        : len(targets) - np.count_nonzero(is_rare)
    ]
    for start in range(0, len(frequent_rows), ROWS_IN_CACHE):
        rows = frequent_rows[start : start + ROWS_IN_CACHE]
        block = states.take(rows, axis=0)
        log_probs[rows] += _frequent_token_log_probs(
            weights, block, targets[rows], gradient
        )
        if gradient is not None:
            grad_states[rows] = block + grad_states.take(rows, axis=0)
    return log_probs, grad_states


def compute_window_gradient(
    parameters: np.ndarray, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed loss, its gradient and the final state for one window of tokens with shape (time, batch)."""
    weights = Weights.over(parameters)
    flat_gradient = np.zeros_like(parameters)
    gradient = Weights.over(flat_gradient)
    embedded = _embeddings_with_bias(weights).take(inputs, axis=0)
    state_masks = (inputs != START_TOKEN).astype(parameters.dtype)
    states = np.ones((*inputs.shape, HIDDEN_SIZE + 1), parameters.dtype)
    tape = []
    for step, state_mask in enumerate(state_masks):
        prev_state = state * state_mask
        state, *activations = _forward_step(weights, embedded[step], prev_state)
        states[step, :, :-1] = state.T
        tape.append((prev_state, *activations))

    log_probs, grad_states = _output_log_probs(
        weights, states.reshape(inputs.size, -1), targets.ravel(), gradient
    )
    grad_states = grad_states.reshape(states.shape)
    grad_hidden = np.zeros_like(state)
    grad_embedded = np.empty((EMBEDDING_SIZE, *inputs.shape), parameters.dtype)
    grad_proj = np.empty((3 * HIDDEN_SIZE, state.shape[1]), parameters.dtype)
    grad_gates, (grad_update, grad_reset, grad_candidate) = grad_proj[
        : 2 * HIDDEN_SIZE
    ], np.split(grad_proj, 3)
    for step in reversed(range(len(inputs))):
        (
            prev_state,
            update_gate,
            state_diff,
            reset_gate,
            recurrent_term,
            gate_divisor,
            candidate_divisor,
        ) = tape.pop()
        grad_hidden += grad_states[step, :, :-1].T
        np.multiply(grad_hidden, state_diff, out=grad_update)
        update_gate *= grad_hidden
        np.subtract(grad_hidden, update_gate, out=grad_candidate)
        _backprop_isru(grad_candidate, candidate_divisor)
        np.multiply(grad_candidate, recurrent_term, out=grad_reset)
        _backprop_isru(grad_gates, gate_divisor)
        grad_gates *= 0.5
        gradient.from_input[:] += grad_proj @ embedded[step]
        np.matmul(weights.from_input[:, :-1].T, grad_proj, out=grad_embedded[:, step])
        grad_candidate *= reset_gate
        gradient.from_state[:] += grad_proj @ prev_state.T
        np.matmul(weights.from_state.T, grad_proj, out=grad_hidden)
        grad_hidden += update_gate
        grad_hidden *= state_masks[step]
    token_ids = inputs.ravel().astype(np.int64)
    for column, grad_column in enumerate(grad_embedded):
        gradient.embedding[:, column] = np.bincount(
            token_ids, grad_column.ravel(), START_TOKEN + 1
        )
    return -float(log_probs.sum()), flat_gradient, state


def _build_inputs(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    inputs = np.roll(tokens, 1)
    inputs[sizes_to_offsets(lengths)[:-1]] = START_TOKEN
    return inputs


class Trainer:
    """Truncated backpropagation through time with Adam, on a private copy of the parameters."""

    def __init__(self, parameters: np.ndarray, learning_rate: float = LEARNING_RATE):
        self.parameters = parameters.copy()
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Train for one epoch on texts of the given ``lengths``, splitting their tokens into parallel sequences."""
        batch_size = min(
            MAX_BATCH_SIZE, math.ceil(len(tokens) / (WINDOW * MIN_UPDATES))
        )
        # Pad the last sequence by wrapping around to the first tokens.
        shape = batch_size, math.ceil(len(tokens) / batch_size)
        inputs, targets = (
            np.resize(token_ids, shape).T.copy()
            for token_ids in (_build_inputs(tokens, lengths), tokens)
        )
        state = np.zeros((HIDDEN_SIZE, batch_size), np.float32)
        for start in range(0, len(inputs), WINDOW):
            window = slice(start, start + WINDOW)
            _, gradient, state = compute_window_gradient(
                self.parameters, inputs[window], targets[window], state
            )
            # Small batches give noisy gradients, so scale down the learning rate.
            self._descend(
                gradient / (WINDOW * batch_size),
                self._rate * min(1.0, math.sqrt(batch_size / 64)),
            )

    def _descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient /= max(1.0, float(np.linalg.norm(gradient)) / MAX_GRADIENT_NORM)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-4
        self.parameters -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / denominator
        )


def _score_batch(
    weights: Weights,
    inputs: np.ndarray,
    tokens: np.ndarray,
    text_offsets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Score texts sorted by descending ``lengths``, one window of steps at a time. The batch shrinks as texts end."""
    embeddings = _embeddings_with_bias(weights)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    state = np.zeros((HIDDEN_SIZE, len(lengths)), embeddings.dtype)
    scores = np.zeros(len(lengths))
    for window in split_by_size(batch_sizes, TOKENS_SCORED_AT_ONCE):
        step_offsets, (steps, text_indices) = sizes_to_offsets(
            batch_sizes[window]
        ).tolist(), expand_group_indices(batch_sizes[window])
        positions = text_offsets[text_indices] + window.start + steps
        embedded = embeddings.take(inputs[positions], axis=0)
        states = np.ones((len(positions), HIDDEN_SIZE + 1), embeddings.dtype)
        for start, end in zip(step_offsets, step_offsets[1:]):
            state = _forward_step(
                weights, embedded[start:end], state[:, : end - start]
            )[0]
            states[start:end, :-1] = state.T
        scores += np.bincount(
            text_indices,
            _output_log_probs(weights, states, tokens[positions])[0],
            len(lengths),
        )
    return scores


def log_likelihoods(
    parameters: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text, carrying the hidden state across all of its tokens."""
    weights = Weights.over(parameters)
    inputs = _build_inputs(tokens, lengths)
    text_offsets = sizes_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    scores = np.empty(len(lengths))
    for text_indices in np.split(
        order, range(MAX_BATCH_SIZE, len(order), MAX_BATCH_SIZE)
    ):
        scores[text_indices] = _score_batch(
            weights, inputs, tokens, text_offsets[text_indices], lengths[text_indices]
        )
    return scores
