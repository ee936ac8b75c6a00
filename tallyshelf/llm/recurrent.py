"""A bidirectional gated recurrent network with attention pooling, and its training, in numpy.

Arrays are laid out as (step, feature, window), so every operation runs along a long last axis. The
two directions are stacked and advance together.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    """The rows of the recurrent weights are those of the update gate, reset gate and candidate."""
    shapes = {
        "input": (2, 3 * hidden, inputs),
        "state": (2, 3 * hidden, hidden),
        "attention": (2 * hidden,),
        "output": (2 * hidden,),
    }
    weights = {
        name: random.normal(0, shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def run_network(
    weights: Weights, inputs: np.ndarray, is_word: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Each window's log-odds, and a function that carries their gradient back.

    That function returns the gradients of the weights and of the inputs. Attention passes over the
    steps at which ``is_word`` is false.
    """
    (steps, _, windows), hidden = inputs.shape, weights["state"].shape[2]
    both_ways = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden, windows), inputs.dtype)
    trace = []
    for step in range(steps):
        fresh = weights["input"] @ both_ways[step] + weights["gate_bias"]
        carried = weights["state"] @ states[step]
        gates = sigmoid(fresh[:, :-hidden] + carried[:, :-hidden])
        update, reset, recalled = (
            gates[:, :hidden],
            gates[:, hidden:],
            carried[:, -hidden:],
        )
        candidate = np.tanh(fresh[:, -hidden:] + reset * recalled)
        states[step + 1] = states[step] + update * (candidate - states[step])
        trace.append((update, reset, recalled, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    energy = np.where(is_word, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(energy - energy.max(axis=0))
    attention /= attention.sum(axis=0)
    votes = weights["output"] @ outputs
    pooled = (attention * votes).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_votes = attention * d_logits
        d_energy = d_votes * (votes - pooled)
        d_outputs = weights["output"][:, None] * d_votes[:, None]
        d_outputs += weights["attention"][:, None] * d_energy[:, None]
        d_states = np.stack([d_outputs[:, :hidden], d_outputs[::-1, hidden:]], axis=1)
        d_fresh = np.empty((steps, 2, 3 * hidden, windows), inputs.dtype)
        d_carried, d_state = np.empty_like(d_fresh), 0
        for step in reversed(range(steps)):
            update, reset, recalled, candidate = trace[step]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - states[step]) * update * (1 - update)
            d_reset = d_candidate * recalled * reset * (1 - reset)
            d_fresh[step] = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_carried[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_state = d_state * (1 - update) + weights["state"].mT @ d_carried[step]
        gradients = {
            "input": (d_fresh @ both_ways.mT).sum(axis=0),
            "state": (d_carried @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_fresh.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sfw,sw->f", outputs, d_energy),
            "output": np.einsum("sfw,sw->f", outputs, d_votes),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_both_ways = weights["input"].mT @ d_fresh
        return gradients, d_both_ways[:, 0] + d_both_ways[::-1, 1]

    return pooled + weights["output_bias"], backward


class Adam:
    """The optimiser of Kingma and Ba (2015), with a rate that falls to 0 over all ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Change the weights in place."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - 0.99**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-4)
            )
