"""A gated recurrent unit (GRU) network (Cho et al., 2014) for next-symbol prediction.

The output layer is a class-factored softmax: one softmax predicts the symbol's class and another
the symbol within that class, so a prediction costs O(sqrt(V)) for V symbols. Both are initialized
from symbol frequencies, so an untrained network is a unigram model. Activations are stored with
one column per token, which keeps NumPy's inner loops long.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from swipelens.llm.arrays import TimeMajorLayout, run_offsets, segment_sums

Weights = dict[str, np.ndarray]

_SCORING_WINDOW = 4096


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    echo: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class _Prediction(NamedTuple):
    """Class and member softmax outputs for a batch of tokens, grouped by class via ``order``."""

    order: np.ndarray
    states: np.ndarray
    spans: list[tuple[int, slice]]
    chances: list[np.ndarray]
    outcomes: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Gru:
    """A GRU in which symbol ``s`` is member ``s % n_members`` of class ``s // n_members``.

    Every text is terminated by the ``end`` symbol, which also resets the hidden state and serves
    as the start symbol of the next text.
    """

    weights: Weights
    class_priors: np.ndarray
    member_priors: np.ndarray
    end: int

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, end_symbol: int, size: int, seed: int
    ) -> "Gru":
        """Initialize a network from ``frequencies``, of shape (n_classes, n_members)."""
        rng = np.random.default_rng(seed)
        n_classes, n_members = frequencies.shape
        weights = {
            "embedding": rng.normal(0, 0.1, (n_classes * n_members, size)),
            "input": rng.normal(0, size**-0.5, (3 * size, size)),
            "recurrent": rng.normal(0, 0.25 * size**-0.5, (3 * size, size)),
            # Spread the update gate biases so initial timescales range from one word to dozens.
            "bias": np.append(np.linspace(-1, 2, size), np.zeros(2 * size))[:, None],
            "classes": np.zeros((n_classes, size)),
            "members": np.zeros((n_classes, n_members, size)),
        }
        symbol_probs = np.maximum(frequencies / frequencies.sum(), 1e-20)
        class_probs = symbol_probs.sum(axis=1, keepdims=True)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            np.log(class_probs).astype(np.float32),
            np.log(symbol_probs / class_probs).astype(np.float32)[:, :, None],
            end_symbol,
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text, carrying state across windows."""
        layout = TimeMajorLayout(offsets)
        inputs = layout.pack(np.roll(symbols, 1))
        targets = layout.pack(symbols)
        log_probs = np.empty(len(symbols), self.class_priors.dtype)
        state = self.blank_state(len(offsets) - 1)
        for first, last in pairwise(
            run_offsets(layout.edges[:-1] // _SCORING_WINDOW).tolist()
        ):
            step_offsets = layout.edges[first : last + 1]
            window = slice(step_offsets[0], step_offsets[-1])
            input_proj = self._drive(inputs[window])
            states = []
            for start, end in pairwise((step_offsets - step_offsets[0]).tolist()):
                state = self._step(
                    input_proj[:, start:end].copy(), state[:, : end - start]
                ).after
                states.append(state)
            pred = self._predict(np.hstack(states), targets[window])
            target_probs = (
                probs[idx] for probs, idx in zip(pred.chances, pred.outcomes)
            )
            log_probs[window][pred.order] = sum(map(np.log, target_probs))
        return segment_sums(layout.unpack(log_probs), offsets)

    def trained_on(
        self, symbols: np.ndarray, window: int, learning_rates: np.ndarray
    ) -> "Gru":
        """Return a copy trained for one epoch on concatenated texts, one Adam step per rate.

        The token stream is split into parallel sequences that form a batch. Backpropagation through
        time is truncated to ``window`` tokens, while the hidden state carries across windows.
        """
        batch_size = -(-len(symbols) // (window * len(learning_rates)))
        learning_rates = learning_rates[: -(-len(symbols) // (window * batch_size))]
        stream = np.resize(symbols, batch_size * len(learning_rates) * window)
        inputs, targets = (
            sequence.reshape(batch_size, len(learning_rates), window).transpose(1, 2, 0)
            for sequence in (np.insert(stream[:-1], 0, self.end), stream)
        )
        network = replace(
            self, weights={n: values.copy() for n, values in self.weights.items()}
        )
        optimizer = _AdamOptimizer(network.weights)
        state = self.blank_state(batch_size)
        for lr, batch_inputs, batch_targets in zip(
            learning_rates.tolist(), inputs, targets
        ):
            grads, state = network.gradients(batch_inputs, batch_targets, state)
            optimizer.descend(grads, lr)
        return network

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the negative log-likelihood gradients and final hidden state for one window.

        ``inputs`` and ``targets`` have shape (steps, batch_size).
        """
        carry_masks = (inputs != self.end).astype(state.dtype)
        steps = []
        for symbols, carry_mask in zip(inputs, carry_masks):
            steps.append(self._step(self._drive(symbols), state * carry_mask))
            state = steps[-1].after
        grads = {name: np.zeros_like(values) for name, values in self.weights.items()}
        states = np.hstack([step.after for step in steps])
        d_states = self._back_through_output(
            self._predict(states, targets.ravel()), grads
        )

        d_carry, d_embeddings = np.zeros_like(state), []
        history = zip(steps, inputs, carry_masks, np.hsplit(d_states, len(steps)))
        for step, symbols, carry_mask, d_state in reversed(list(history)):
            d_input_proj, d_carry = self._back_through_step(
                step, d_carry + d_state, grads
            )
            d_carry *= carry_mask
            grads["input"] += d_input_proj @ self.weights["embedding"].take(
                symbols, axis=0
            )
            grads["bias"] += d_input_proj.sum(axis=1, keepdims=True)
            d_embeddings.append(self.weights["input"].T @ d_input_proj)
        reversed_ids = inputs[::-1].ravel().astype(np.intp)
        for unit, d_unit in enumerate(np.hstack(d_embeddings)):
            grads["embedding"][:, unit] = np.bincount(
                reversed_ids, d_unit, len(grads["embedding"])
            )
        return grads, state

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (self.weights["recurrent"].shape[1], batch_size), self.class_priors.dtype
        )

    def _drive(self, symbols: np.ndarray) -> np.ndarray:
        input_proj = (
            self.weights["input"] @ self.weights["embedding"].take(symbols, axis=0).T
        )
        input_proj += self.weights["bias"]
        return input_proj

    def _step(self, input_proj: np.ndarray, state: np.ndarray) -> _Step:
        """Run one GRU time step, overwriting ``input_proj`` in place."""
        size = len(state)
        hidden_proj = self.weights["recurrent"].dot(state)
        gates = input_proj[: 2 * size]
        candidate = input_proj[2 * size :]
        # Compute the update and reset gates, with the sigmoid expressed in terms of tanh.
        gates += hidden_proj[: 2 * size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        hidden_proj = hidden_proj[2 * size :]
        candidate += gates[size:] * hidden_proj
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[:size]
        next_state += candidate
        return _Step(state, gates, hidden_proj, candidate, next_state)

    def _back_through_step(
        self, step: _Step, d_next_state: np.ndarray, grads: Weights
    ) -> tuple[np.ndarray, np.ndarray]:
        size = len(d_next_state)
        d_prev_direct = d_next_state * step.gates[:size]
        d_candidate = (d_next_state - d_prev_direct) * (
            1 - step.candidate * step.candidate
        )
        d_update = d_next_state * (step.before - step.candidate)
        d_input_proj = np.concatenate((d_update, d_candidate * step.echo, d_candidate))
        d_input_proj[: 2 * size] *= 2 * step.gates * (1 - step.gates)
        d_hidden_proj = d_input_proj.copy()
        d_hidden_proj[2 * size :] *= step.gates[size:]
        grads["recurrent"] += d_hidden_proj @ step.before.T
        return d_input_proj, d_prev_direct + self.weights["recurrent"].T @ d_hidden_proj

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> _Prediction:
        order = np.argsort(targets, kind="stable")
        classes, members = np.divmod(targets[order], self.member_priors.shape[1])
        states = states.take(order, axis=1)
        class_offsets = run_offsets(classes).tolist()
        spans = [
            (classes[start], slice(start, end))
            for start, end in pairwise(class_offsets)
        ]
        within_class = (
            self.weights["members"][class_id] @ states[:, span]
            + self.member_priors[class_id]
            for class_id, span in spans
        )
        probs = [
            self.weights["classes"] @ states + self.class_priors,
            np.hstack(list(within_class)),
        ]
        for logits in probs:
            # Hidden states lie in [-1, 1], so exponentiating the logits cannot overflow.
            np.exp(logits, out=logits)
            logits *= 1 / logits.sum(axis=0)
        columns = np.arange(len(order))
        return _Prediction(
            order, states, spans, probs, [(classes, columns), (members, columns)]
        )

    def _back_through_output(self, pred: _Prediction, grads: Weights) -> np.ndarray:
        for probs, target_idx in zip(pred.chances, pred.outcomes):
            probs[target_idx] -= 1
        d_class_logits, d_member_logits = pred.chances
        grads["classes"] += d_class_logits @ pred.states.T
        d_states = self.weights["classes"].T @ d_class_logits
        for class_id, span in pred.spans:
            grads["members"][class_id] = (
                d_member_logits[:, span] @ pred.states[:, span].T
            )
            d_states[:, span] += (
                self.weights["members"][class_id].T @ d_member_logits[:, span]
            )
        inverse_order = np.empty_like(pred.order)
        inverse_order[pred.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=1)


class _AdamOptimizer:
    MEAN_DECAY, SQUARE_DECAY = 0.8, 0.99
    # Adam's epsilon, set high to damp updates to the weights of rarely seen symbols.
    DAMPING = 0.1

    def __init__(self, weights: Weights):
        self.weights, self.updates = weights, 0
        self.moments = {
            name: np.zeros_like([values] * 2) for name, values in weights.items()
        }

    def descend(self, grads: Weights, lr: float) -> None:
        self.updates += 1
        lr /= 1 - self.MEAN_DECAY**self.updates
        bias_correction = 1 - self.SQUARE_DECAY**self.updates
        for name, grad in grads.items():
            mean, mean_sq = self.moments[name]
            mean += (1 - self.MEAN_DECAY) * (grad - mean)
            mean_sq += (1 - self.SQUARE_DECAY) * (grad * grad - mean_sq)
            self.weights[name] -= (
                lr * mean / (np.sqrt(mean_sq / bias_correction) + self.DAMPING)
            )
