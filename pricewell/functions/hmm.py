"""Three-state Gaussian hidden Markov models on many return series at once (numpy).

A small helper for the tasks: Spark hands each task the return series of some
tickers, one per row.  A series is one ticker's history, at most one return per
trading day, so it fits in a task comfortably.

The forward and backward recursions go day by day, each step for a group of
series together, so that the cost of a step is shared between them.  A group is
sorted by length, longest first: a step then concerns its first so many series,
and the shorter ones cost nothing.  A series gets the same model whichever
others are in its group.  Probabilities are normalised at every step, so long
series neither overflow nor underflow.

States are labelled after fitting by their mean return: highest 'bull',
lowest 'bear', the middle one 'sideways'.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

REGIMES = ["bull", "bear", "sideways"]
_VAR_FLOOR = 1e-10
#: Probabilities below this count as 0: processors are very slow with the smallest numbers.
_TINY = 1e-100
#: Series per group: enough to share the cost of a step, few enough for a worker's memory (some 300 MB for six years of returns).
GROUP = 1024
PARAMETERS = ("means", "stds", "trans", "start")


class _Room:
    """Large arrays by name whose memory serves again in the next update: getting it anew takes longer than the sums."""

    def __init__(self) -> None:
        self._held: dict[str, np.ndarray] = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self._held or self._held[name].size < size:
            self._held[name] = np.zeros(size)
        return self._held[name][:size].reshape(shape)


def _emissions(x: np.ndarray, means: np.ndarray, var: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Density of each return (n, series) in each state, as (n, states, series)."""
    out = np.empty((len(x), *means.shape)) if out is None else out
    factor, height = -0.5 / var, 1 / np.sqrt(2.0 * np.pi * var)
    for days in _blocks(len(x)):
        b = np.subtract(x[days, None], means, out=out[days])
        b *= b
        b *= factor
        np.exp(b, out=b)
        b *= height
        b += 1e-300
    return out


def _blocks(steps: int) -> Iterator[slice]:
    """Successive steps, few enough at a time for the processor's cache; always the same, so that sums are too."""
    return (slice(i, min(i + 32, steps)) for i in range(0, steps, 32))


def _stretches(lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(first step, end, series) of the stretches of steps that concern the same number of series; ``lengths`` falls."""
    ends = np.unique(lengths)
    return [(int(a), int(b), int((lengths >= b).sum())) for a, b in zip([0, *ends], ends)]


def _forward(b: np.ndarray, trans: np.ndarray, start: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State probabilities given the returns up to each step, those forecast for the step before it came, and the log-likelihoods."""
    filtered, ahead, scale = np.zeros_like(b), np.ones_like(b), np.ones((len(b), b.shape[2]))
    ahead[0] = start
    last = None
    for first, end, m in _stretches(lengths):
        moves = trans[:, :, :m]
        joint = np.empty_like(moves)
        last = None if last is None else last[:, :m]
        for density, now, expected, total in zip(b[first:end, :, :m], filtered[first:end, :, :m], ahead[first:end, :, :m], scale[first:end, :m]):
            if last is not None:
                np.multiply(moves, last[:, None], out=joint)
                np.add.reduce(joint, axis=0, out=expected)
            np.multiply(expected, density, out=now)
            np.add.reduce(now, axis=0, out=total)
            np.divide(now, total, out=now)
            last = now
    return filtered, ahead, np.cumsum(np.log(scale), axis=0)[-1]


def _smooth(filtered: np.ndarray, ahead: np.ndarray, trans: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given all returns, and their ratio to ``ahead``; both are 0 after a series' end."""
    smoothed, ratio = np.zeros_like(filtered), np.zeros_like(filtered)
    np.maximum(ahead, 1e-300, out=ahead)
    columns = np.arange(len(lengths))
    smoothed[lengths - 1, :, columns] = filtered[lengths - 1, :, columns]
    for first, end, m in reversed(_stretches(lengths)):
        # From a stretch's last day on, some series end and the others go on into the next stretch.
        on = int((lengths > end).sum())
        if on:
            smoothed[end - 1, :, :on] = filtered[end - 1, :, :on] * (trans[:, :, :on] * ratio[end, :, :on]).sum(axis=1)
        moves = trans[:, :, :m]
        joint, back = np.empty_like(moves), np.empty_like(moves[0])
        np.divide(smoothed[end - 1, :, :m], ahead[end - 1, :, :m], out=ratio[end - 1, :, :m])
        later = ratio[end - 1, :, :m]
        days = slice(first, end - 1)
        for now, given, expected, r in zip(*(a[days, :, :m][::-1] for a in (smoothed, filtered, ahead, ratio))):
            np.multiply(moves, later, out=joint)
            np.add.reduce(joint, axis=1, out=back)
            np.multiply(given, back, out=now)
            np.divide(now, expected, out=r)
            later = r
    return smoothed, ratio


def _both_ways(x: np.ndarray, means: np.ndarray, var: np.ndarray, trans: np.ndarray, start: np.ndarray, lengths: np.ndarray, room: _Room) -> tuple[np.ndarray, ...]:
    """What :func:`_forward` gives, and per step how well each state explains the returns from there on, up to a factor.

    Read from its end, a series takes the same recursion with the transitions turned round.
    So each step of the loop does one day from the start and one from the end.
    """
    n, k, m = len(x), *means.shape
    density, given, expected = (room(name, n, k, 2 * m) for name in ("density", "given", "expected"))
    scale = room("scale", n, 2 * m)
    for days in _blocks(n):
        density[::-1, :, m:][days] = _emissions(x[days], means, var, density[days, :, :m])
    moves = np.concatenate([trans, trans.swapaxes(0, 1)], axis=2)
    joint = np.empty_like(moves)
    # The columns of the series that end on a day: from the end, they begin there.
    ends = {n - int(length): slice(m + int((lengths > length).sum()), m + int((lengths >= length).sum())) for length in np.unique(lengths)}
    last = None
    for i, (now, before, total, weight) in enumerate(zip(given, expected, scale, density)):
        if last is None:
            before[:, :m], before[:, m:] = start, 1.0
        else:
            np.multiply(moves, last, out=joint)
            np.add.reduce(joint, axis=0, out=before)
            if i in ends:
                before[:, ends[i]] = 1.0
        np.multiply(before, weight, out=now)
        np.add.reduce(now, axis=0, out=total)
        np.divide(now, total, out=now)
        last = now[:, None]
    loglik = np.zeros(m)
    for days in _blocks(n):
        on = np.arange(n)[days, None] < lengths
        loglik += np.cumsum(np.log(np.where(on, scale[days, :m], 1.0)), axis=0)[-1]
    return given[:, :, :m], expected[:, :, :m], loglik, given[::-1, :, m:]


def _groups(series: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of series of similar length: their places, their lengths, and their values (n, series) with zeros after the end."""
    order = np.argsort([-len(x) for x in series], kind="stable")
    # Groups of equal size, as a small one costs nearly as much as a large one.
    for at in np.array_split(order, -(-len(order) // GROUP)) if len(order) else []:
        lengths = np.array([len(series[j]) for j in at])
        x = np.zeros((lengths[0], len(at)))
        for column, j in enumerate(at):
            x[: lengths[column], column] = series[j]
        yield at, lengths, x


def _stacked(models: Sequence[dict]) -> list[np.ndarray]:
    """The parameters of several models, with the models along the last axis."""
    return [np.stack([np.asarray(m[name], float) for m in models], axis=-1) for name in PARAMETERS]


def filter_all(series: Sequence[np.ndarray], models: Sequence[dict]) -> Iterator[tuple[int, np.ndarray]]:
    """For the place of each series: its state probabilities P(state_t | x_1..x_t) per step under its model."""
    for at, lengths, x in _groups(series):
        means, stds, trans, start = _stacked([models[place] for place in at])
        filtered, _, _ = _forward(_emissions(x, means, stds**2), trans, start, lengths)
        for column, place in enumerate(at):
            yield int(place), filtered[: lengths[column], :, column]


def forward_filter(x: np.ndarray, means, stds, trans, start) -> tuple[np.ndarray, float]:
    """Filtered state probabilities P(state_t | x_1..x_t) per step, and the log-likelihood."""
    means, stds, trans, start = _stacked([dict(zip(PARAMETERS, (means, stds, trans, start)))])
    x = np.asarray(x, float)[:, None]
    filtered, _, loglik = _forward(_emissions(x, means, stds**2), trans, start, np.array([len(x)]))
    return filtered[:, :, 0], float(loglik[0])


def _first_guess(x: np.ndarray, k: int) -> dict:
    """Quantile means, equal deviations and sticky transitions."""
    trans = np.full((k, k), 0.05 / (k - 1))
    np.fill_diagonal(trans, 0.95)
    return {"means": np.quantile(x, np.linspace(0.15, 0.85, k)), "stds": np.full(k, x.std()), "trans": trans, "start": np.full(k, 1.0 / k)}


def _updated(x: np.ndarray, filtered: np.ndarray, ahead: np.ndarray, later: np.ndarray, trans: np.ndarray, lengths: np.ndarray, room: _Room) -> tuple[np.ndarray, ...]:
    """Means, variances, transitions and start that fit the states given all returns best."""
    n, k, m = filtered.shape
    smoothed, ratio, lost = room("smoothed", n, k, m), room("ratio", n, k, m), np.zeros(m, bool)
    for days in _blocks(n):
        on = np.arange(n)[days, None] < lengths
        both = np.multiply(ahead[days], later[days], out=smoothed[days]).sum(axis=1)
        lost |= (on & (both < 1e-200)).any(axis=0)
        share = np.where(on, 1 / np.maximum(both, 1e-200), 0.0)[:, None]
        smoothed[days] *= share
        np.multiply(later[days], share, out=ratio[days])
    if lost.any():
        # The two directions agree on no state that numbers can hold: go back from the end day by day.
        some = (np.ascontiguousarray(a[..., lost]) for a in (filtered, ahead, trans, lengths))
        smoothed[..., lost], ratio[..., lost] = _smooth(*some)
    pairs, weight, means = np.zeros((k, k, m)), np.zeros((k, m)), np.zeros((k, m))
    for days in _blocks(n):
        after = ratio[days.start + 1 : days.stop + 1]
        pairs += np.einsum("tis,tjs->ijs", filtered[days][: len(after)], after)
        weight += smoothed[days].sum(axis=0)
        means += np.einsum("tks,ts->ks", smoothed[days], x[days])
    moves = trans * pairs
    left = moves.sum(axis=1, keepdims=True)
    weight = np.maximum(weight, 1e-300)
    means /= weight
    var = np.zeros((k, m))
    for days in _blocks(n):
        spread = x[days, None] - means
        spread *= spread
        spread *= smoothed[days]
        var += spread.sum(axis=0)
    trans = np.where(left > 1e-12, moves / np.maximum(left, 1e-300), trans)
    trans[trans < _TINY] = 0.0
    return means, np.maximum(var / weight, _VAR_FLOOR), trans, np.where(smoothed[0] < _TINY, 0.0, smoothed[0])


def _labelled(means: np.ndarray, var: np.ndarray, trans: np.ndarray, start: np.ndarray) -> dict:
    """One model's parameters with its states in the order of ``REGIMES``."""
    order = np.argsort(-means)  # bull, sideways, bear by mean
    pick = [order[0], order[-1], order[1]]  # bull, bear, sideways
    return {"means": means[pick], "stds": np.sqrt(var[pick]), "trans": trans[np.ix_(pick, pick)], "start": start[pick]}


def fit_all(series: Sequence[np.ndarray], inits: Sequence[dict | None] | None = None, k: int = 3, max_iter: int = 60, tol: float = 1e-4) -> list[dict]:
    """Baum-Welch fit of each series.

    The start is deterministic (quantile means, sticky transitions) unless
    ``inits`` gives a previous fit to continue from (a warm start, as when a
    window grows).  ``converged`` tells whether the log-likelihood gained less
    than ``tol`` in the end, or ``max_iter`` updates were made without that.
    """
    fits: list[dict] = [{}] * len(series)
    room = _Room()
    for at, lengths, x in _groups(series):
        means, stds, trans, start = _stacked([(inits and inits[place]) or _first_guess(series[place], k) for place in at])
        var = np.maximum(stds**2, _VAR_FLOOR)
        before = np.full(len(at), -np.inf)
        for updates in range(max_iter + 1):
            filtered, ahead, loglik, later = _both_ways(x, means, var, trans, start, lengths, room)
            converged = loglik - before < tol
            done = converged | (updates == max_iter)
            for i in np.flatnonzero(done):
                found = {"log_likelihood": float(loglik[i]), "iterations": updates, "converged": bool(converged[i])}
                fits[at[i]] = _labelled(*(a[..., i] for a in (means, var, trans, start))) | found
            if done.all():
                break
            before = loglik
            means, var, trans, start = _updated(x, filtered, ahead, later, trans, lengths, room)
            if done.any():
                at, lengths = at[~done], lengths[~done]
                # Unlike an index, compress keeps the series side by side in memory.
                x, before, means, var, trans, start = (np.compress(~done, a, axis=-1) for a in (x[: lengths[0]], before, means, var, trans, start))
    return fits


def fit(x: np.ndarray, init: dict | None = None) -> dict:
    """Baum-Welch fit of one series, see :func:`fit_all`."""
    return fit_all([np.asarray(x, float)], [init])[0]
