"""Train a classifier from only positive and unlabelled examples (PU learning).

Based on Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Unlabelled
examples are a mixture with a known fraction ``prior`` of positives, so the loss on negatives is the loss
on the mixture minus ``prior`` times the loss on positives. Overfitting drives this estimate below zero,
which is impossible for a true loss; training then takes a gradient ascent step on it instead.
"""

from typing import NamedTuple

import numpy as np

from tokentide.llm.arrays.ragged import Ragged

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_SECOND_MOMENT_DECAY = 0.99


class Examples(NamedTuple):
    """Sparse passage features. Example ``i`` has one or more passages, starting at ``offsets[i]``."""

    offsets: np.ndarray
    passages: np.ndarray
    features: np.ndarray
    values: np.ndarray


class LinearModel(NamedTuple):
    """Linear passage classifier. An example's score is the maximum of its passage scores."""

    weights: np.ndarray
    bias: float

    def passage_logits(self, examples: Examples) -> Ragged:
        weighted_sums = np.bincount(
            examples.passages,
            self.weights[examples.features] * examples.values,
            examples.offsets[-1],
        )
        return Ragged(weighted_sums + self.bias, examples.offsets)

    def probabilities(self, examples: Examples) -> np.ndarray:
        return _sigmoid(self.passage_logits(examples).reduce(np.maximum, self.bias))


def compute_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk under logistic loss with respect to each example's logit."""
    positive_weights = prior * is_positive / max(is_positive.sum(), 1)
    negative_weights = ~is_positive / max((~is_positive).sum(), 1) - positive_weights
    negative_grads = negative_weights * _sigmoid(logits)
    if negative_weights @ np.logaddexp(0, logits) < 0:
        return -negative_grads
    return negative_grads - positive_weights * _sigmoid(-logits)


def fit(
    examples: Examples,
    is_positive: np.ndarray,
    n_features: int,
    prior: float,
    penalty: float,
) -> LinearModel:
    """Minimise the risk plus an L2 term (``penalty`` times half the squared weights) with full-batch Adam."""
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    example_indices = np.repeat(np.arange(len(is_positive)), np.diff(examples.offsets))
    for step in range(1, _TRAINING_STEPS + 1):
        model = LinearModel(parameters[:-1], parameters[-1])
        passage_logits = model.passage_logits(examples)
        logits = passage_logits.reduce(np.maximum, model.bias)
        logit_grads = compute_risk_gradients(logits, is_positive, prior)

        is_max = passage_logits.values == logits[example_indices]
        passage_grads = (
            is_max
            * (logit_grads / np.bincount(example_indices, is_max))[example_indices]
        )
        weight_grads = np.bincount(
            examples.features,
            passage_grads[examples.passages] * examples.values,
            n_features,
        )
        gradient = np.append(weight_grads + penalty * model.weights, logit_grads.sum())

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - _SECOND_MOMENT_DECAY**step)
            / (1 - _MOMENTUM**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return LinearModel(parameters[:-1], float(parameters[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
