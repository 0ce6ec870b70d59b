"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Sequences have shape (step, feature, window), so each step is one matrix product over all
windows. Weights are a dict of arrays, and gradients are a dict with the same keys.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[np.ndarray, Weights]]

_DIRECTION_SLICES = {"ahead": slice(None), "back": slice(None, None, -1)}


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights for ``n_hidden`` units in each direction."""

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    weights = {
        "attention": init_normal(2 * n_hidden),
        "output": init_normal(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }
    for direction in _DIRECTION_SLICES:
        weights[f"{direction}_input"] = init_normal(3 * n_hidden, n_inputs)
        weights[f"{direction}_state"] = init_normal(3 * n_hidden, n_hidden) / 2
        weights[f"{direction}_bias"] = np.zeros((3 * n_hidden, 1), np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


def window_logits(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Compute one logit per window, attending to the steps where ``attention_mask`` is true.

    Also returns a backward function that maps logit gradients to input and weight gradients.
    """
    runs = {
        name: _run_gru_direction(weights, name, inputs[order])
        for name, order in _DIRECTION_SLICES.items()
    }
    states = np.concatenate(
        [runs[name][0][order] for name, order in _DIRECTION_SLICES.items()], axis=1
    )
    attention_scores = np.where(attention_mask, weights["attention"] @ states, -1e9)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_step_logits = attention * d_logits
        d_heads = {
            "output": d_step_logits,
            "attention": d_step_logits * (step_logits - pooled),
        }
        gradients = {
            name: np.einsum("tw,thw->h", d, states) for name, d in d_heads.items()
        }
        gradients["output_bias"] = d_logits.sum(keepdims=True)
        d_states = sum(
            weights[name][:, None] * d[:, None] for name, d in d_heads.items()
        )
        d_inputs = np.zeros_like(inputs)
        for (name, order), d_gru_states in zip(
            _DIRECTION_SLICES.items(), np.split(d_states, 2, axis=1)
        ):
            d_gru_inputs, gru_gradients = runs[name][1](d_gru_states[order])
            d_inputs += d_gru_inputs[order]
            gradients |= gru_gradients
        return d_inputs, gradients

    return pooled + weights["output_bias"], backward


def _run_gru_direction(
    weights: Weights, direction: str, inputs: np.ndarray
) -> tuple[np.ndarray, Backward]:
    """Return one direction's hidden states and a function for backpropagation through time."""
    names = [f"{direction}_{suffix}" for suffix in ("input", "state", "bias")]
    w_input, w_state, bias = (weights[name] for name in names)
    n = w_state.shape[1]
    states = np.zeros((len(inputs) + 1, n, inputs.shape[2]), inputs.dtype)

    def compute_gates(step: int) -> tuple[np.ndarray, ...]:
        input_proj = w_input @ inputs[step] + bias
        state_proj = w_state @ states[step]
        gates = sigmoid(input_proj[: 2 * n] + state_proj[: 2 * n])
        update = gates[:n]
        reset = gates[n:]
        recurrent_term = state_proj[2 * n :]
        return (
            update,
            reset,
            recurrent_term,
            np.tanh(input_proj[2 * n :] + reset * recurrent_term),
        )

    for step in range(len(inputs)):
        update, _, _, candidate = compute_gates(step)
        states[step + 1] = states[step] + update * (candidate - states[step])

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_inputs = np.empty_like(inputs)
        d_state = np.zeros_like(states[0])
        d_w_input, d_w_state, d_bias = map(np.zeros_like, (w_input, w_state, bias))
        for step in reversed(range(len(inputs))):
            update, reset, recurrent_term, candidate = compute_gates(step)
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_w_input += d_input_proj @ inputs[step].T
            d_w_state += d_state_proj @ states[step].T
            d_bias += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[step] = w_input.T @ d_input_proj
            d_state = d_state * (1 - update) + w_state.T @ d_state_proj
        return d_inputs, dict(zip(names, (d_w_input, d_w_state, d_bias)))

    return states[1:], backward


class Adam:
    """The Adam optimiser with decoupled weight decay. It updates ``weights`` in place."""

    def __init__(self, weights: Weights, decay: float = 0.01):
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one optimisation step with per-parameter learning rates."""
        self.steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self.steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] -= learning_rates[name] * (
                mean / rms + self.decay * self.weights[name]
            )
