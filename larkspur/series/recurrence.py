"""The exponential smoothing recurrence, vectorized over many series within a task.

Each series is a column of a matrix, sorted by descending length. Its state is a column of level, trend and one
entry per season; its smoothing parameters are a column of alpha, beta, gamma and phi. Initialization follows
Hyndman, Koehler, Ord and Snyder (2008), "Forecasting with Exponential Smoothing", section 2.6.1.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

ADDITIVE = "additive"
MULTIPLICATIVE = "multiplicative"

_TREND_INIT_POINTS = 10


@dataclass(frozen=True)
class ModelComponents:
    """The components of a smoothing model: `trend` and `season` are `ADDITIVE`, `MULTIPLICATIVE` or None."""

    trend: str | None = None
    season: str | None = None
    period: int = 1

    def __post_init__(self) -> None:
        if {self.trend, self.season} - {None, ADDITIVE, MULTIPLICATIVE} or (
            self.season is None
        ) != (self.period == 1):
            raise ValueError(f"no such smoothing model: {self}")

    @property
    def needs_positive(self) -> bool:
        return MULTIPLICATIVE in (self.trend, self.season)

    @property
    def shortest(self) -> int:
        """The minimum number of points needed to initialize the model."""
        return max(2 * self.period, _TREND_INIT_POINTS + 2 * (self.period // 2))

    @property
    def starting_points(self) -> int:
        """The maximum number of points used to compute the initial state."""
        return max(5 * self.period, self.shortest)

    @property
    def first_guess(self) -> tuple[float, float, float, float]:
        """The initial smoothing parameters for estimation. Parameters of an absent component stay fixed."""
        return (
            0.3,
            0.05 if self.trend else 0.0,
            0.05 if self.season else 0.0,
            0.95 if self.trend else 1.0,
        )

    def flat_state(self, level: float) -> np.ndarray:
        """Return a state with the given level and no trend or seasonality."""
        return np.array(
            [
                level,
                self.trend == MULTIPLICATIVE,
                *[self.season == MULTIPLICATIVE] * self.period,
            ],
            float,
        )

    def starting_state(self, values: np.ndarray) -> np.ndarray:
        """Estimate the initial state from the first points of a series.

        Seasonal indices come from the first periods' deviations from their centred moving average. Level and trend
        come from a linear fit to the first ten moving averages, or the first ten values for a non-seasonal model.
        """
        state = self.flat_state(0.0)
        if self.season:
            head = values[
                : max(min(5, len(values) // self.period) * self.period, self.shortest)
            ]
            kernel = (
                np.ones(self.period)
                if self.period % 2
                else np.convolve(np.ones(self.period), [0.5, 0.5])
            )
            values = np.convolve(head, kernel / self.period, "valid")
            idx = np.arange(len(values)) + self.period // 2
            remove = np.subtract if self.season == ADDITIVE else np.divide
            means = np.bincount(
                idx % self.period, remove(head[idx], values)
            ) / np.bincount(idx % self.period)
            state[2:] = remove(means, means.mean())
        times = np.arange(_TREND_INIT_POINTS) - (_TREND_INIT_POINTS - 1) / 2
        slope = times @ (values[:_TREND_INIT_POINTS] - values[0]) / (times @ times)
        state[0] = (
            values[:_TREND_INIT_POINTS].mean() - slope * (_TREND_INIT_POINTS + 1) / 2
        )
        if self.trend:
            state[1] = slope if self.trend == ADDITIVE else 1 + slope / state[0]
        return state

    def run(
        self,
        values: np.ndarray,
        lengths: np.ndarray,
        params: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each series' one-step-ahead estimates and its final state, rotated so the next season comes first.

        For a seasonal model with a multiplicative component, the estimate is NaN wherever the level, with or
        without its trend, is not positive.
        """
        add_trend, remove_trend = (
            (np.multiply, np.divide)
            if self.trend == MULTIPLICATIVE
            else (np.add, np.subtract)
        )
        add_season, remove_season = (
            (np.multiply, np.divide)
            if self.season == MULTIPLICATIVE
            else (np.add, np.subtract)
        )
        damp = np.power if self.trend == MULTIPLICATIVE else np.multiply
        estimates = values.copy()
        states = states.copy()
        start = 0
        for end in np.unique(lengths):
            n_active = np.count_nonzero(lengths >= end)
            alpha, beta, gamma, phi = params[:, :n_active]
            level, trend, *seasons = states[:, :n_active]
            for t in range(start, end):
                value = values[t, :n_active]
                season = seasons[t % self.period]
                trend = damp(trend, phi)
                expected = add_trend(level, trend)
                estimates[t, :n_active] = add_season(expected, season)
                level, prev_level = (
                    expected + alpha * (remove_season(value, season) - expected),
                    level,
                )
                if self.needs_positive and self.season:
                    estimates[t, :n_active][
                        np.minimum(np.minimum(prev_level, level), expected) <= 0
                    ] = np.nan
                if self.trend:
                    trend = trend + beta * (remove_trend(level, prev_level) - trend)
                if self.season:
                    season += gamma * (remove_season(value, expected) - season)
            states[0, :n_active], states[1, :n_active], start = level, trend, end

        # Normalizing the seasonal indices leaves estimates unchanged and makes states with the same forecasts equal.
        next_seasons = np.take_along_axis(
            states[2:],
            (np.arange(self.period)[:, None] + lengths) % self.period,
            axis=0,
        )
        states[2:] = next_seasons
        if (self.trend, self.season) != (MULTIPLICATIVE, ADDITIVE):
            mean = next_seasons.mean(axis=0)
            states[0], states[2:] = add_season(states[0], mean), remove_season(
                next_seasons, mean
            )
            if (self.trend, self.season) == (ADDITIVE, MULTIPLICATIVE):
                states[1] *= mean
        return estimates, states

    def chained_starts(
        self, chunk_size: int, params: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the initial states of consecutive chunks, and of the following chunk, from their trial runs.

        In an additive model the final state depends linearly on the initial state, so the chain is solved exactly.
        Otherwise each chunk starts from the previous chunk's final state.
        """
        size = 2 + self.period
        starts = starts.reshape(-1, size)
        ends = ends.reshape(-1, size)
        initial_states = np.vstack([starts[:1], ends])
        if not self.needs_positive:
            _, step_transition = self.run(
                np.zeros((1, size)),
                np.ones(size, int),
                np.tile(params[:, None], size),
                np.eye(size),
            )
            chunk_transition = np.linalg.matrix_power(step_transition, chunk_size)
            for chunk_index, start in enumerate(starts):
                initial_states[chunk_index + 1] += chunk_transition @ (
                    initial_states[chunk_index] - start
                )
        return initial_states


def iter_padded_batches(
    series: Sequence[np.ndarray], max_values: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of about `max_values` values as (series indices, zero-padded matrix, series lengths)."""
    lengths = np.array([len(values) for values in series])
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        indices, remaining = np.split(
            remaining, [max(1, max_values // lengths[remaining[0]])]
        )
        matrix = np.zeros((lengths[indices[0]], len(indices)))
        for col, index in enumerate(indices):
            matrix[: lengths[index], col] = series[index]
        yield indices, matrix, lengths[indices]
