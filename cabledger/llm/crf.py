"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the weighted features of each item labelled 1, plus a
transition weight for each pair of adjacent labels that depends on the relation between the items.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class LabelledSequences(NamedTuple):
    """Concatenated training sequences, with one feature row, relation and label per item."""

    features: np.ndarray
    relations: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters, indexed as `weights[feature]` and `transitions[relation, prev_label, label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, relations: Sequence[int]) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        emissions = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        if not emissions:
            return []
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission, relation in zip(emissions[1:], relations[1:]):
            (t00, t01), (t10, t11) = transitions[relation]
            paths_to_0 = (score_0 + t00, score_1 + t10)
            paths_to_1 = (score_0 + t01, score_1 + t11)
            backpointers.append(
                (paths_to_0[1] > paths_to_0[0], paths_to_1[1] > paths_to_1[0])
            )
            score_0 = max(paths_to_0)
            score_1 = max(paths_to_1) + emission
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]

    def gradient(self, sequences: LabelledSequences) -> "ChainModel":
        """Compute the log-likelihood gradient as observed minus expected feature counts.

        The forward-backward algorithm is vectorized across all sequences.
        """
        features, relations, labels, lengths = sequences
        emissions = np.stack(
            [np.zeros(len(labels)), features @ self.weights.astype(features.dtype)], 1
        )
        potentials = self.transitions[relations] + emissions[:, None, :]
        starts = np.cumsum(lengths) - lengths
        indices_by_position = [
            starts[lengths > pos] + pos for pos in range(1, lengths.max())
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in indices_by_position:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + potentials[idx], 1
            )
        for idx in reversed(indices_by_position):
            backward[idx - 1] = np.logaddexp.reduce(
                potentials[idx] + backward[idx, None, :], 2
            )
        log_z = np.logaddexp.reduce(forward + backward, 1)
        residuals = labels - np.exp(forward[:, 1] + backward[:, 1] - log_z)

        edge_ends = np.delete(np.arange(len(labels)), starts)
        scaled_backward = (backward[edge_ends] - log_z[edge_ends, None])[:, None, :]
        edge_grads = -np.exp(
            forward[edge_ends - 1, :, None] + potentials[edge_ends] + scaled_backward
        )
        edge_grads[
            np.arange(len(edge_ends)), labels[edge_ends - 1], labels[edge_ends]
        ] += 1
        transition_grads = [
            edge_grads[relations[edge_ends] == n].sum(0)
            for n in range(len(self.transitions))
        ]
        return ChainModel(
            residuals.astype(features.dtype) @ features, np.array(transition_grads)
        )


def fit_crf(
    sequences: LabelledSequences,
    n_relations: int,
    l2_penalty: float = 0.5,
    n_steps: int = 150,
    lr: float = 0.3,
) -> ChainModel:
    """Maximise the L2-regularized log-likelihood using Adam with linear learning rate decay."""
    n_features = sequences.features.shape[1]
    params, moment1, moment2 = np.zeros((3, n_features + 4 * n_relations))
    model = ChainModel(
        params[:n_features], params[n_features:].reshape(n_relations, 2, 2)
    )
    for step in range(1, n_steps + 1) if len(sequences.labels) else ():
        likelihood_grad = model.gradient(sequences)
        grad = (
            np.append(likelihood_grad.weights, likelihood_grad.transitions)
            - l2_penalty * params
        )
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.1 * (grad**2 - moment2)
        bias_correction = 1 - 0.9**step
        params += (
            lr
            * (1 - step / (n_steps + 1))
            * moment1
            / (np.sqrt(moment2 * bias_correction) + 1e-9)
        )
    return model
