"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

import numpy as np

from tillwise.llm import ragged

BATCH_SIZE = 64
LEARNING_RATE = 0.15
WEIGHT_DECAY = 1e-3
# Keep every label's probability above zero, so that products of probabilities do not underflow.
_MIN_SCORE = -30


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal label probabilities per position and the expected transition counts.

    `scores` has one row per position across all sequences and one column per label.
    """
    order, steps = ragged.get_time_major_order(offsets)
    emissions = scores[order]
    emissions = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    exp_transitions = np.exp(transitions - transitions.max()).astype(scores.dtype)
    ones = np.ones((len(exp_transitions), 1), scores.dtype)
    step_pairs = [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in zip(steps, steps[1:], strict=False)
    ]

    forward = emissions.copy()
    for prev_step, step in step_pairs:
        alpha = (forward[prev_step] @ exp_transitions) * emissions[step]
        forward[step] = alpha / (alpha @ ones)
    backward = np.ones_like(emissions)
    for prev_step, step in reversed(step_pairs):
        beta = (backward[step] * emissions[step]) @ exp_transitions.T
        backward[prev_step] = beta / (beta @ ones)

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    forward = forward[inverse_order]
    backward = backward[inverse_order]
    emissions = emissions[inverse_order]
    next_messages = backward[1:] * emissions[1:]
    next_messages /= ((forward[:-1] @ exp_transitions) * next_messages) @ ones
    next_messages[np.diff(ragged.offsets_to_segment_ids(offsets)) > 0] = 0
    marginals = forward * backward
    return marginals / (marginals @ ones), exp_transitions * (
        forward[:-1].T @ next_messages
    )


def fit_crf(
    tokens: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
    feature_offsets: np.ndarray,
    label_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature-label weights and transition weights by maximising conditional likelihood.

    `tokens` and `labels` have one row per training sequence, and AdaGrad runs for one epoch. The
    features of token t are `features[feature_offsets[t]:feature_offsets[t + 1]]`.
    """
    weights = np.zeros((features.max() + 1, label_count))
    transitions = np.zeros((label_count, label_count))
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    feature_counts = np.diff(feature_offsets)
    for start in range(0, len(tokens), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        token_ids = tokens[batch].ravel()
        targets = labels[batch]
        feature_ids = features[
            ragged.concat_ranges(feature_offsets[token_ids], feature_counts[token_ids])
        ]
        token_offsets = ragged.lengths_to_offsets(feature_counts[token_ids])
        sequence_offsets = np.arange(len(targets) + 1) * targets.shape[1]
        scores = ragged.sum_segments(weights[feature_ids], token_offsets)
        errors, transition_grad = forward_backward(
            scores, transitions, sequence_offsets
        )
        errors[np.arange(targets.size), targets.ravel()] -= 1
        np.subtract.at(transition_grad, (targets[:, :-1], targets[:, 1:]), 1)

        positions = ragged.offsets_to_segment_ids(token_offsets)
        label_grads = [
            np.bincount(feature_ids, error[positions], len(weights))
            for error in errors.T
        ]
        grads = [np.column_stack(label_grads) + WEIGHT_DECAY * weights, transition_grad]
        for params, grad, accumulator in zip(
            (weights, transitions), grads, accumulators, strict=True
        ):
            accumulator += grad**2
            params -= LEARNING_RATE * grad / np.sqrt(accumulator)
    return weights, transitions
