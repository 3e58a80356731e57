"""EM estimation and inference for a Markov-switching autoregression, on one task's batch of series.

See Hamilton, "A New Approach to the Economic Analysis of Nonstationary Time Series" (1989).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Pseudo-count given to the current parameters, so that estimates for rare states stay defined.
_PRIOR_WEIGHT = 10.0
_MIN_VARIANCE = 0.25
_NUM_TERMS = 4


@dataclass(frozen=True)
class MarkovSwitchingModel:
    """Model of signals with mean ``level + severity * effect`` and one severity per hidden state.

    ``persistence`` is the AR(1) coefficient on deviations from that mean. Without it, any run of
    slightly high values would be explained as a state transition.

    ``observations`` arrays have shape (series, step, signal). NaN marks a missing value, and pads
    each series beyond its entry in ``lengths``.
    """

    initial: np.ndarray
    transitions: np.ndarray
    severity: np.ndarray
    level: np.ndarray
    effect: np.ndarray
    persistence: np.ndarray
    variance: np.ndarray

    @property
    def count_length(self) -> int:
        return 2 + self.transitions.size * (1 + self.level.size * _NUM_TERMS**2)

    def expected_counts(
        self, observations: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the E-step and return the sufficient statistics as one summable vector.

        The vector holds the log-likelihood, the number of steps, and the expected count and
        moments of each transition.
        """
        posteriors, log_likelihood = self._move_probabilities(observations)
        mask = np.arange(observations.shape[1]) < lengths[:, None]
        posteriors = posteriors[mask]
        terms = _build_regression_terms(observations)[mask]
        moments = np.tensordot(
            posteriors, terms[..., :, None] * terms[..., None, :], axes=(0, 0)
        )
        return np.concatenate(
            [
                [log_likelihood, len(posteriors)],
                posteriors.sum(0).ravel(),
                moments.ravel(),
            ]
        )

    def refitted(self, stats: np.ndarray) -> tuple[MarkovSwitchingModel, float]:
        """Run the M-step; return the updated model and this model's log-likelihood per step."""
        (log_likelihood, num_steps), counts, moments = np.split(
            stats, [2, 2 + self.transitions.size]
        )
        counts = (
            counts.reshape(self.transitions.shape) + _PRIOR_WEIGHT * self.transitions
        )
        moments = moments.reshape(*counts.shape, -1, _NUM_TERMS, _NUM_TERMS)

        def inner_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.einsum("ijka,ijkab,ijkb->k", left, moments, right)

        # Coordinate descent: residuals are linear in each parameter, so each update is least squares.
        model = replace(self, transitions=counts / counts.sum(axis=1, keepdims=True))
        for name in ("persistence", "effect", "level"):
            value = getattr(model, name)
            residual = model._residual()
            slope = replace(model, **{name: value + 1})._residual() - residual
            delta = inner_product(slope, residual) / (
                inner_product(slope, slope) + _PRIOR_WEIGHT
            )
            model = replace(model, **{name: value - delta})
        residual = model._residual()
        num_observed = moments[..., 0, 0].sum(axis=(0, 1))
        sum_of_squares = (
            inner_product(residual, residual) + _PRIOR_WEIGHT * self.variance
        )
        variance = np.maximum(
            sum_of_squares / (num_observed + _PRIOR_WEIGHT), _MIN_VARIANCE
        )
        return replace(model, variance=variance), log_likelihood / max(num_steps, 1)

    def state_probabilities(self, observations: np.ndarray) -> np.ndarray:
        """Return the smoothed state probabilities, with shape (series, step, state)."""
        return self._move_probabilities(observations)[0].sum(axis=2)

    def _residual(self) -> np.ndarray:
        """Return the coefficients that map regression terms to residuals.

        The shape is (previous state, state, signal, term).
        """
        mean = self.level + np.outer(self.severity, self.effect)
        ar_coef = self.persistence
        return np.stack(
            np.broadcast_arrays(-mean, 1.0, ar_coef * mean[:, None], -ar_coef), axis=-1
        )

    def _move_probabilities(self, observations: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the transition posteriors and log-likelihood, using scaled forward-backward.

        The posteriors have shape (series, step, previous state, state).
        """
        residuals = np.einsum(
            "ntka,ijka->ntijk",
            _build_regression_terms(observations),
            self._residual(),
            optimize=True,
        )
        weights = np.exp(-0.5 * residuals**2 @ (1 / self.variance)) * self.transitions
        log_likelihood = (
            -0.5 * (~np.isnan(observations) @ np.log(2 * np.pi * self.variance)).sum()
        )
        forward = np.empty(weights.shape[:3])
        filtered = self.initial
        for step in range(observations.shape[1]):
            forward[:, step] = filtered
            filtered = np.einsum("ni,nij->nj", forward[:, step], weights[:, step])
            scale = filtered.sum(axis=1, keepdims=True)
            filtered /= scale
            weights[:, step] /= scale[..., None]
            log_likelihood += np.log(scale).sum()
        for step in range(observations.shape[1] - 1, 0, -1):
            weights[:, step - 1] *= weights[:, step].sum(axis=2)[:, None, :]
        return forward[..., None] * weights, log_likelihood


def _build_regression_terms(observations: np.ndarray) -> np.ndarray:
    """Return ``[1, value, 1, previous value]`` per observation, with missing terms set to 0."""
    is_observed = ~np.isnan(observations)
    current = np.stack([is_observed, np.nan_to_num(observations)], axis=-1)
    previous = np.zeros_like(current)
    previous[:, 1:] = current[:, :-1]
    return np.concatenate([current, previous * is_observed[..., None]], axis=-1)
