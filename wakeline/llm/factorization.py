"""A second-order factorization machine over bags of hashed terms (Rendle, 2010).

    log-odds = bias + sum of w[i] x[i] + sum over i < j of <v[i], v[j]> x[i] x[j]

The pairwise sum is computed in linear time, as half the difference between the squared sum and the
sum of squares. Informative terms, those strongly associated with the label, have x = 1 so that no
amount of benign text dilutes them. A document's other (background) terms are L2-normalised and
their sum is capped, so that document length alone does not drive the prediction.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from wakeline.llm.arrays import lengths_to_offsets, list_sums, gather_lists
from wakeline.llm.labels import sigmoid

MAX_VOCABULARY = 1 << 18
# Likelihood-ratio threshold that about one term in ten thousand exceeds by chance.
MIN_INFORMATIVE_EVIDENCE = 15.0
# In a large sample weak associations also pass that test, so a term must additionally be this many
# times more frequent in one class than in the other.
MIN_INFORMATIVE_RATIO = 10
MAX_BACKGROUND_SUM = 8
TYPICAL_EXAMPLES = 1000
BATCH_SIZE = 32
COUNTING_PASSES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad training, which stops after ``epochs`` or ``max_steps``.

    Each step drops a fraction ``dropout`` of the terms to prevent co-adaptation.
    """

    factors: int = 8
    epochs: int = 40
    max_steps: int = 700
    learning_rate: float = 0.3
    decay: float = 0.002
    dropout: float = 0.2
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Row i of ``parameters`` holds the weight and then the factors of ``vocabulary[i]``."""

    vocabulary: pd.Index
    telling: np.ndarray
    parameters: np.ndarray
    bias: float
    background_sum: float = MAX_BACKGROUND_SUM

    @classmethod
    def fit(
        cls,
        terms: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Fit by minimising the logistic loss. Duplicate terms must be adjacent within each list.

        Unless both classes are present, only the smoothed prior odds are learned.
        """
        num_positives = int(labels.sum())
        has_both_classes = 0 < num_positives < len(labels)
        vocabulary, is_informative = (
            _select_terms(terms, offsets, labels) if has_both_classes else ([], [])
        )
        rng = np.random.default_rng(config.seed)
        parameters = rng.normal(0, 0.05, (len(vocabulary), 1 + config.factors))
        parameters[:, 0] = 0
        model = cls(
            pd.Index(vocabulary, dtype=np.int32),
            np.asarray(is_informative, bool),
            parameters.astype(np.float32),
            float(np.log((num_positives + 1) / (len(labels) - num_positives + 1))),
        )
        if has_both_classes:
            # The pairwise sum is quadratic in background_sum, so cap it at a typical value.
            sample_offsets = offsets[: TYPICAL_EXAMPLES + 1]
            in_vocab_counts = np.diff(
                model._encode(terms[: sample_offsets[-1]], sample_offsets)[2]
            )
            model.background_sum = float(
                np.clip(np.median(in_vocab_counts) ** 0.5, 1, MAX_BACKGROUND_SUM)
            )
            model._descend(terms, offsets, labels, config, rng)
        return model

    def predict(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each list of terms."""
        return sigmoid(self._forward(*self._encode(terms, offsets))[0])

    def _encode(self, terms: np.ndarray, offsets: np.ndarray):
        """Return the parameter rows, feature values x and list offsets of in-vocabulary terms."""
        rows = self.vocabulary.get_indexer(terms)
        counts = list_sums(rows >= 0, offsets)
        rows = rows[rows >= 0]
        sizes = np.maximum(counts, 1).astype(np.float32)
        values = np.repeat(np.minimum(sizes**-0.5, self.background_sum / sizes), counts)
        values[self.telling[rows]] = 1
        return rows, values, lengths_to_offsets(counts)

    def _forward(self, rows: np.ndarray, values: np.ndarray, offsets: np.ndarray):
        """Return the log-odds, plus the scaled parameters and their sums for the gradient."""
        scaled = self.parameters.take(rows, axis=0)
        scaled *= values[:, None]
        sums = list_sums(scaled, offsets)
        squares = list_sums(
            np.einsum("ij,ij->i", scaled[:, 1:], scaled[:, 1:]), offsets
        )
        pairwise = (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        return self.bias + sums[:, 0] + pairwise, scaled, sums

    def _descend(self, terms, offsets, labels, config: TrainingConfig, rng) -> None:
        accumulator = np.ones_like(self.parameters)
        bias_accumulator = 1.0
        order = np.concatenate(
            [rng.permutation(len(labels)) for _ in range(config.epochs)]
        )
        for start in range(0, len(order), BATCH_SIZE)[: config.max_steps]:
            batch = order[start : start + BATCH_SIZE]
            indices, batch_offsets = gather_lists(offsets, batch)
            rows, values, batch_offsets = self._encode(terms[indices], batch_offsets)
            keep_mask = rng.random(len(rows)) >= config.dropout
            active_rows, gradient, bias_gradient = self._gradient(
                rows[keep_mask],
                values[keep_mask],
                lengths_to_offsets(list_sums(keep_mask, batch_offsets)),
                labels[batch],
            )
            gradient += config.decay * self.parameters[active_rows]
            accumulator[active_rows] += np.square(gradient)
            gradient /= np.sqrt(accumulator[active_rows])
            self.parameters[active_rows] -= config.learning_rate * gradient
            bias_accumulator += bias_gradient**2
            self.bias -= config.learning_rate * bias_gradient / bias_accumulator**0.5

    def _gradient(self, rows, values, offsets, labels):
        """Return the parameter rows active in a batch, their gradients and the bias gradient."""
        log_odds, scaled, sums = self._forward(rows, values, offsets)
        errors = (sigmoid(log_odds) - labels).astype(np.float32)
        term_grads = np.repeat(sums, np.diff(offsets), axis=0) - scaled
        term_grads[:, 0] = 1
        term_grads *= (np.repeat(errors, np.diff(offsets)) * values)[:, None]
        active_rows, counts = np.unique(rows, return_counts=True)
        return (
            active_rows,
            list_sums(term_grads[np.argsort(rows)], lengths_to_offsets(counts)),
            float(errors.sum()),
        )


def _select_terms(terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
    """Select the vocabulary and flag the terms that are strongly associated with the label."""
    vocabulary, pos_counts, counts = map(
        np.concatenate, zip(*_count_terms(terms, offsets, labels))
    )
    g_statistic = 2 * (
        _log_likelihood(pos_counts, counts)
        + _log_likelihood(labels.sum() - pos_counts, len(labels) - counts)
        - _log_likelihood(labels.sum(), len(labels))
    )
    ratio = (
        (pos_counts + 0.5)
        / (counts - pos_counts + 0.5)
        * (len(labels) / labels.sum() - 1)
    )
    is_informative = (g_statistic >= MIN_INFORMATIVE_EVIDENCE) & (
        np.maximum(ratio, 1 / ratio) >= MIN_INFORMATIVE_RATIO
    )
    top_indices = np.lexsort((-counts, ~is_informative))[:MAX_VOCABULARY]
    return vocabulary[top_indices], is_informative[top_indices]


def _count_terms(terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray):
    """Yield recurring terms with their positive and total example counts, per hash partition."""
    is_first = np.append(True, terms[1:] != terms[:-1])[: len(terms)]
    is_first[offsets[offsets < len(terms)]] = True
    is_positive = np.repeat(labels == 1, np.diff(offsets))
    for partition in range(COUNTING_PASSES):
        indices = np.flatnonzero(
            is_first & (terms.astype(np.uint8) % COUNTING_PASSES == partition)
        )
        unique_terms, inverse, counts = np.unique(
            terms[indices], return_inverse=True, return_counts=True
        )
        pos_counts = np.bincount(
            inverse[is_positive[indices]], minlength=len(unique_terms)
        )
        yield unique_terms[counts > 1], pos_counts[counts > 1], counts[counts > 1]


def _log_likelihood(successes, trials):
    """Return the Bernoulli log-likelihood of the counts at the maximum-likelihood rate."""
    outcome_counts = (successes, trials - successes)
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in outcome_counts
    )
