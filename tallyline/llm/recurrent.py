"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Putting the window axis last keeps each gate of each
time step contiguous in memory. Both directions are computed together along a leading axis of size 2.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for backpropagation."""

    inputs: np.ndarray
    gates: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    states: np.ndarray
    joined: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. ``input`` and ``state`` stack update, reset and candidate rows."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, input_size),
        "state": init_weights(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": init_weights(hidden_size, 2 * hidden_size),
        "query": init_weights(hidden_size),
        "output": init_weights(2 * hidden_size),
        "intercept": np.zeros(1, np.float32),
    }


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the cache, attending only to steps where ``mask`` is true."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = parameters["state"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = parameters["input"] @ bidir_inputs[step] + parameters["bias"]
        state_proj = parameters["state"] @ states[step]
        gate_values = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        recurrent_term = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term)
        states[step + 1] = candidate + update * (states[step] - candidate)
        gates.append((gate_values, recurrent_term, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(parameters["key"] @ outputs)
    scores = np.where(mask, parameters["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,shw->hw", attention, outputs)
    logits = parameters["output"] @ pooled + parameters["intercept"]
    return logits, ForwardCache(
        bidir_inputs, gates, states, outputs, keys, attention, pooled
    )


def backward(
    parameters: Parameters, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate the logit gradients and return the parameter and input gradients."""
    hidden_size = parameters["state"].shape[2]
    d_pooled = parameters["output"][:, None] * d_logits
    d_attention = (cache.joined * d_pooled).sum(axis=1)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_key_proj = parameters["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_outputs = cache.attention[:, None] * d_pooled + parameters["key"].T @ d_key_proj
    d_step_outputs = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_state = np.zeros_like(d_step_outputs[0])
    d_input_proj = []
    d_state_proj = []
    for step, (gate_values, recurrent_term, candidate) in reversed(
        list(enumerate(cache.gates))
    ):
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        d_state = d_state + d_step_outputs[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_state * (cache.states[step] - candidate),
            d_candidate * recurrent_term,
        ]
        d_gate_logits = (
            np.concatenate(d_gates, axis=1) * gate_values * (1 - gate_values)
        )
        d_input_proj.append(np.concatenate([d_gate_logits, d_candidate], axis=1))
        d_state_proj.append(
            np.concatenate([d_gate_logits, d_candidate * reset], axis=1)
        )
        d_state = d_state * update + _transpose(parameters["state"]) @ d_state_proj[-1]

    d_input_proj = np.stack(d_input_proj[::-1])
    d_state_proj = np.stack(d_state_proj[::-1])
    gradients = {
        "input": (d_input_proj @ _transpose(cache.inputs)).sum(axis=0),
        "state": (d_state_proj @ _transpose(cache.states[:-1])).sum(axis=0),
        "bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
        "key": (d_key_proj @ _transpose(cache.joined)).sum(axis=0),
        "query": np.einsum("sw,shw->h", d_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "intercept": d_logits.sum(keepdims=True),
    }
    d_inputs = _transpose(parameters["input"]) @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (beta1=0.9, beta2=0.999) that updates parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
