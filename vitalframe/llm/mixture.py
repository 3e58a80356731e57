"""Mixture model that estimates a document's languages and their proportions.

See Lui et al., "Automatic Detection and Language Identification of Multilingual Documents" (2014).
Each word is modelled as drawn from one language, chosen according to per-document mixture weights.
"""

from __future__ import annotations

import numpy as np

# An additional language must improve the log likelihood by more than this plus log(n_words) / 2.
LANGUAGE_PENALTY = 8.0
_CONVERGENCE_TOLERANCE = 2e-3


def infer_mixture(
    log_likelihoods: np.ndarray,
    log_priors: np.ndarray,
    penalty: float = LANGUAGE_PENALTY,
) -> tuple[dict[int, float], float]:
    """Return the selected languages' weights and a 0-1 confidence score for the dominant one.

    ``log_likelihoods`` has shape (words, languages). Languages are selected greedily, in descending
    order of their weight in the full mixture, and kept if they improve the penalised likelihood.
    The score is the dominant language's weight times its posterior against the unselected languages.
    """
    # Clip from below so that a single outlier word cannot rule out a language.
    clipped = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -penalty
    )
    likelihoods = np.exp(clipped.T, dtype=np.float64, order="C")
    monolingual_loglik = clipped.sum(axis=0, dtype=np.float64)
    min_gain = penalty + np.log(len(clipped)) / 2

    selected = [int((monolingual_loglik + log_priors).argmax())]
    weights = np.ones(1)
    loglik = monolingual_loglik[selected[0]]
    full_weights, full_loglik = fit_proportions(likelihoods)
    for language in np.argsort(-full_weights, kind="stable").tolist():
        if full_loglik - loglik <= min_gain:
            break
        if language not in selected:
            new_weights, new_loglik = fit_proportions(
                likelihoods[[*selected, language]]
            )
            if new_loglik - loglik > min_gain:
                selected = [*selected, language]
                weights = new_weights
                loglik = new_loglik

    log_joint = monolingual_loglik + log_priors
    unselected_log_odds = np.delete(log_joint, selected) - log_joint[selected[0]]
    score = weights.max() / (1 + np.exp(unselected_log_odds).sum())
    return dict(zip(selected, weights.tolist())), min(float(score), 1.0)


def fit_proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit mixture weights by expectation-maximisation and return them with the log likelihood.

    ``likelihoods`` has shape (languages, words).
    """
    n_languages, n_words = likelihoods.shape
    weights = np.full(n_languages, 1 / n_languages)
    max_delta = 1.0
    while max_delta > _CONVERGENCE_TOLERANCE:
        new_weights = weights * (likelihoods @ (1 / (weights @ likelihoods))) / n_words
        weights, max_delta = new_weights, abs(new_weights - weights).max()
    return weights, float(np.log(weights @ likelihoods).sum())
