"""A linear-chain conditional random field (CRF) with two tags (Lafferty et al., 2001).

Sequences are concatenated, and forward-backward runs over all of them as one parallel scan, so a
long document needs no more Python steps than a short one.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.text_blocks import lengths_to_offsets, concat_ranges

_MAX_SCORE = 30.0
_INITIAL_BIAS = -7.0
_N_STEPS = 300
_BATCH_CHAINS = 1024
_LEARNING_RATE = 0.5
_PENALTY = 0.02


@dataclass(frozen=True)
class ChainField:
    """A binary linear-chain CRF.

    The score of tag 1 is the bias plus the token's feature weights, plus a transition weight if
    the previous tag is also 1. ``parameters`` holds the feature weights, then the bias, then the
    transition weight. Features are given as one row of weight indices per token, with -1 for none.
    """

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, n_weights: int
    ) -> "ChainField":
        """Maximise the penalised likelihood using AdaGrad on seeded mini-batches of sequences."""
        prior = np.concatenate([np.zeros(n_weights), [_INITIAL_BIAS, 0.0]])
        model = cls(prior)
        sum_sq_grad = np.full(len(prior), 1.0)
        rng = np.random.default_rng(0)
        n_sequences = len(offsets) - 1
        for _ in range(_N_STEPS if n_sequences else 0):
            batch = rng.choice(
                n_sequences, min(n_sequences, _BATCH_CHAINS), replace=False
            )
            lengths = offsets[batch + 1] - offsets[batch]
            tokens = concat_ranges(offsets[batch], lengths)
            grad = model.gradient(
                features[tokens], tags[tokens], lengths_to_offsets(lengths)
            )
            grad -= _PENALTY * len(batch) / n_sequences * (model.parameters - prior)
            sum_sq_grad += grad**2
            model = cls(model.parameters + _LEARNING_RATE * grad / np.sqrt(sum_sq_grad))
        return model

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token, given its full sequence."""
        _, forward, backward = self._messages(features, offsets)
        return _normalize(forward * backward)[1]

    def gradient(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the log-likelihood gradient: observed minus expected counts per parameter."""
        factors, forward, backward = self._messages(features, offsets)
        residuals = tags - _normalize(forward * backward)[1]
        pair_marginals = _normalize(
            forward[:, None, :-1] * factors[..., 1:] * backward[:, 1:]
        )
        pair_residuals = np.concatenate(
            [[0], tags[:-1] * tags[1:] - pair_marginals[1, 1], [0]]
        )
        pair_residuals[offsets] = 0
        weight_grad = np.bincount(
            features.ravel() + 1,
            np.repeat(residuals, features.shape[1]),
            len(self.parameters) - 1,
        )
        return np.concatenate(
            [weight_grad[1:], [residuals.sum(), pair_residuals.sum()]]
        )

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the factors and the forward and backward messages.

        Factors are indexed by ``[previous tag, tag, token]`` and messages by ``[tag, token]``.
        """
        weights, (bias, transition) = (
            np.append(self.parameters[:-2], 0),
            self.parameters[-2:],
        )
        odds = np.exp(
            (bias + weights[features].sum(axis=1)).clip(-_MAX_SCORE, _MAX_SCORE)
        )
        factors = np.ones((2, 2, len(odds)))
        factors[0, 1], factors[1, 1] = odds, odds * np.exp(transition)
        # The first token of a sequence ignores the previous tag, keeping sequences independent.
        starts = offsets[offsets < len(odds)]
        factors[1, 1, starts] = odds[starts]
        backward = np.ones((2, len(odds)))
        backward[:, :-1] = _scan(factors.transpose(1, 0, 2)[..., :0:-1])[:, ::-1]
        return factors, _scan(factors), backward


def _scan(factors: np.ndarray) -> np.ndarray:
    """Return the normalised column sums of each matrix prefix product, using a pairwise scan."""
    n = factors.shape[-1]
    vectors = np.empty((2, n))
    vectors[:, :1] = _normalize(factors[..., :1].sum(axis=0))
    if n > 1:
        left = factors[..., : n - 1 : 2]
        right = factors[..., 1::2]
        vectors[:, 1::2] = _scan(
            _normalize(left[:, :1] * right[0] + left[:, 1:] * right[1])
        )
        prev = vectors[:, 1 : n - 1 : 2]
        even_factors = factors[..., 2::2]
        vectors[:, 2::2] = _normalize(
            prev[0] * even_factors[0] + prev[1] * even_factors[1]
        )
    return vectors


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))
