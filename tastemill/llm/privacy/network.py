"""A character-level bidirectional LSTM with a conditional random field (CRF) output layer (Huang,
Xu and Yu, 2015; Lample et al., 2016).

Arrays are time-major, with the position in the window on the first axis and the window on the last,
so each recurrence step is vectorized over all windows and both directions. Tags use BIO encoding:
tag 0 is outside any span, and kind k has tag 2k + 1 at the beginning of a span and 2k + 2 inside it.
"""

from dataclasses import dataclass, fields

import numpy as np

OUTSIDE_TAG = 0

_FLOAT_DTYPE = np.float32
# Score of an invalid BIO transition: entering an inside tag from anywhere but the same span.
_FORBIDDEN_TRANSITION_SCORE = -60.0


@dataclass(frozen=True, eq=False)
class Network:
    """The BiLSTM-CRF parameters. For each direction, `gates` maps a step's input (previous hidden
    state, character embedding and bias) to the input, forget and output gates and the candidate.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_kinds: int,
        embedding_dim: int,
        hidden_size: int,
        seed: int,
    ) -> "Network":
        """Initialize a random network, biased toward retaining cell state and the outside tag."""
        rng = np.random.default_rng(seed)
        n_tags = 2 * n_kinds + 1
        n_inputs = hidden_size + embedding_dim + 1
        gates = rng.normal(0, 0.5 / np.sqrt(n_inputs), (2, 4 * hidden_size, n_inputs))
        gates[:, hidden_size : 2 * hidden_size, -1] = np.linspace(0, 1.5, hidden_size)
        params = (
            rng.normal(0, 0.5, (embedding_dim, n_symbols)),
            gates,
            rng.normal(0, 0.1, (2, n_tags, hidden_size)),
            np.where(np.arange(n_tags) == OUTSIDE_TAG, 3.0, 0.0)[:, None],
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(_FLOAT_DTYPE) for param in params))

    def arrays(self) -> list[np.ndarray]:
        """Return the parameter arrays in field order."""
        return [getattr(self, field.name) for field in fields(self)]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Score every tag at every position. `cache` collects activations for backpropagation."""
        (seq_len, n_windows), hidden_size = symbols.shape, self.readout.shape[2]
        scores = np.empty((seq_len, len(self.tag_bias), n_windows), self.gates.dtype)
        scores[:] = self.tag_bias
        inputs = np.ones((2, self.gates.shape[2], n_windows), scores.dtype)
        hidden = inputs[:, :hidden_size]
        cell = np.zeros((2, hidden_size, n_windows), scores.dtype)
        hidden[:] = 0
        lookup = self.embeddings.T.copy()
        for step in range(seq_len):
            positions = [step, seq_len - 1 - step]
            inputs[:, hidden_size:-1] = lookup.take(
                symbols[positions], axis=0
            ).transpose(0, 2, 1)
            activations = self.gates @ inputs
            np.tanh(activations, out=activations)
            # sigmoid(2x) = (tanh(x) + 1) / 2; the factor of two is absorbed into the weights.
            activations[:, : 3 * hidden_size] += 1
            activations[:, : 3 * hidden_size] *= 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), activations, prev_cell, tanh_cell))
            np.multiply(output_gate, tanh_cell, out=hidden)
            for pos, logits in zip(positions, self.readout @ hidden):
                scores[pos] += logits
        return scores

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Decode the most probable tag sequence of each window from its `emissions`.

        If the outside tag leads at every position by more than two transitions could offset, the
        all-outside path is optimal. Only the remaining windows need Viterbi decoding.
        """
        transitions = self.moves()
        tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.int8)
        margin = (
            scores[:, OUTSIDE_TAG] - scores[:, OUTSIDE_TAG + 1 :].max(axis=1)
        ).min(axis=0)
        ambiguous = np.flatnonzero(
            margin <= 2 * (transitions.max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG])
        )
        trellis = scores.take(ambiguous, axis=2)
        for pos in range(1, len(trellis)):
            trellis[pos] += (trellis[pos - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        best_tag = tags[-1, ambiguous] = trellis[-1].argmax(axis=0)
        for pos in range(len(trellis) - 2, -1, -1):
            best_tag = tags[pos, ambiguous] = (
                trellis[pos] + transitions[:, best_tag]
            ).argmax(axis=0)
        return tags

    def moves(self) -> np.ndarray:
        """Return the tag-to-tag transition scores, with invalid BIO transitions masked."""
        source, target = np.indices(self.transitions.shape)
        is_inside = (target != OUTSIDE_TAG) & (target % 2 == 0)
        is_forbidden = is_inside & (source != target) & (source != target - 1)
        return np.where(is_forbidden, _FORBIDDEN_TRANSITION_SCORE, self.transitions)

    def gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the negative log-likelihood of the windows' true `tags`, and its gradient."""
        cache: list[tuple[np.ndarray, ...]] = []
        scores = self.emissions(symbols, cache)
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, self.moves(), tags
        )
        inputs, activations, prev_cell, tanh_cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = _split_gates(activations)
        hidden_size = self.readout.shape[2]
        d_logits = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.readout.mT @ d_logits

        cell_derivative = output_gate * (1 - tanh_cell**2)
        gate_derivatives = [
            candidate * 2 * input_gate * (1 - input_gate),
            prev_cell * 2 * forget_gate * (1 - forget_gate),
            tanh_cell * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_inputs = np.empty_like(inputs)
        d_cell = d_recurrent = 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_outputs[step] + d_recurrent
            d_cell = d_cell + d_hidden * cell_derivative[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_cell = d_cell * forget_gate[step]
            d_recurrent = d_inputs[step, :, :hidden_size]

        d_embedded = d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
        d_embeddings = [
            np.bincount(symbols.ravel(), row.ravel(), self.embeddings.shape[1])
            for row in d_embedded.transpose(1, 0, 2)
        ]
        return loss, Network(
            np.array(d_embeddings, d_gates.dtype),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_logits @ (output_gate * tanh_cell).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def _split_gates(activations: np.ndarray) -> list[np.ndarray]:
    size = activations.shape[-2] // 4
    return [
        activations[..., start : start + size, :] for start in range(0, 4 * size, size)
    ]


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients with respect to the emission and transition scores:
    the expected counts, from the scaled forward-backward algorithm, minus the observed counts.
    """
    shifted_scores = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted_scores)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for pos in range(len(exp_scores)):
        if pos:
            forward[pos] *= exp_transitions.T @ forward[pos - 1]
        scales[pos] = forward[pos].sum(axis=0)
        forward[pos] /= scales[pos]
    exp_scores /= scales
    for pos in range(len(exp_scores) - 1, 0, -1):
        backward[pos - 1] = exp_transitions @ (exp_scores[pos] * backward[pos])

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(np.float64)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (shifted_scores * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    grads = forward * backward - one_hot, expected_counts - observed_counts
    # Round negligible gradients to zero; they would otherwise become denormals, which are very slow.
    return float(loss), *(grad.round(12).astype(scores.dtype) for grad in grads)
