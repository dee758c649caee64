"""A generalised additive classifier with pairwise interactions (Lou et al., 2013).

A sample's log-odds are an intercept plus one lookup table entry per term, where a term is a binned feature or feature
pair. Tables are trained by cyclic gradient boosting: each term in turn fits a shallow tree to the residuals and adds
it to its table, scaled by the learning rate. Main effects are fitted first. Pairs are then ranked by the gain on the
residuals from one split per axis, and the top pairs are boosted in the same way.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.1
L2_REGULARISATION = 1.0
# Stop boosting after this many rounds with no improvement in validation loss. Every fifth row is held out.
EARLY_STOPPING_ROUNDS = 5
VALIDATION_STRIDE = 5
MIN_IMPROVEMENT = 1e-5


@dataclass
class Term:
    """A lookup table over one or two features, with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A fitted model, whose size depends only on the number of features."""

    intercept: float
    terms: list[Term]

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log-odds: the intercept plus the contribution of every term."""
        return sum(
            (term.table.take(term.cells(samples)) for term in self.terms),
            np.full(len(samples), self.intercept),
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability."""
        return _sigmoid(self.log_odds(samples))


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, max_pairs: int = 6, max_rounds: int = 100
) -> AdditiveModel:
    """Fit 0/1 labels to a matrix of finite features. If either class is missing, fit only the smoothed class prior."""
    positives = int(labels.sum())
    model = AdditiveModel(
        float(np.log((positives + 1) / (len(labels) - positives + 1))), []
    )
    if 0 < positives < len(labels):
        bin_edges = [_compute_bin_edges(column, FEATURE_BINS) for column in samples.T]
        _boost(
            model,
            [_init_term((i,), bin_edges) for i in range(len(bin_edges))],
            samples,
            labels,
            max_rounds,
        )
        _boost(
            model,
            _select_interaction_terms(model, samples, labels, max_pairs),
            samples,
            labels,
            max_rounds,
        )
    return model


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Place bin edges between adjacent values: at quantiles, and in the widest gaps, which often separate classes."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, bins) / bins, method="lower")
    )
    split_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct), kind="stable")[-(bins // 8) :]
    )
    split_indices = split_indices[split_indices < len(distinct) - 1]
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    return Term(
        features,
        [edges[i] for i in features],
        np.zeros([len(edges[i]) + 1 for i in features]),
    )


def _select_interaction_terms(
    model: AdditiveModel, samples: np.ndarray, labels: np.ndarray, max_pairs: int
) -> list[Term]:
    bin_edges = [_compute_bin_edges(column, PAIR_BINS) for column in samples.T]
    probs = model.probabilities(samples)
    splittable_features = [i for i, edges in enumerate(bin_edges) if len(edges)]
    terms = [
        _init_term(pair, bin_edges) for pair in combinations(splittable_features, 2)
    ]
    return sorted(
        terms,
        key=lambda term: -_fit_interaction_tree(
            _build_histogram(term, term.cells(samples), labels, probs)
        )[0],
    )[:max_pairs]


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    max_rounds: int,
) -> None:
    """Fit ``terms`` to the model's residuals with early stopping, and append them to the model."""
    log_odds = model.log_odds(samples)
    term_cells = [term.cells(samples) for term in terms]
    is_train = np.arange(len(samples)) % VALIDATION_STRIDE != VALIDATION_STRIDE - 1
    is_validation = is_train if is_train.all() else ~is_train
    best_loss, best_round, best_tables = np.inf, 0, [term.table for term in terms]
    for round_index in range(max_rounds + 1):
        loss = np.logaddexp(0, (1 - 2 * labels) * log_odds)[is_validation].mean()
        if loss < best_loss - MIN_IMPROVEMENT:
            best_loss, best_round, best_tables = (
                loss,
                round_index,
                [term.table for term in terms],
            )
        if round_index == min(best_round + EARLY_STOPPING_ROUNDS, max_rounds):
            break
        for term, cells in zip(terms, term_cells, strict=True):
            hist = _build_histogram(
                term, cells[is_train], labels[is_train], _sigmoid(log_odds[is_train])
            )
            step = LEARNING_RATE * (
                _fit_tree(hist, TREE_DEPTH)
                if len(term.features) == 1
                else _fit_interaction_tree(hist)[1]
            )
            term.table = term.table + step
            log_odds += step.take(cells)
    model.terms += [
        Term(term.features, term.edges, table)
        for term, table in zip(terms, best_tables, strict=True)
    ]


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians per table cell, stacked along a new last axis."""
    sums = [
        np.bincount(cells, values, term.table.size)
        for values in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _fit_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    cumulative = np.cumsum(hist, axis=0)
    gains = (
        _gain(cumulative[:-1])
        + _gain(cumulative[-1] - cumulative[:-1])
        - _gain(cumulative[-1])
    )
    if depth == 0 or not (gains > 0).any():
        return np.full(len(hist), _leaf_value(cumulative[-1]))
    split = gains.argmax() + 1
    return np.concatenate(
        [_fit_tree(hist[:split], depth - 1), _fit_tree(hist[split:], depth - 1)]
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell leaf values of the best tree with one split on each of two features."""
    cumulative = hist.cumsum(axis=0).cumsum(axis=1)
    top_left = cumulative[:-1, :-1]
    top = cumulative[:-1, -1:]
    left = cumulative[-1:, :-1]
    total = cumulative[-1, -1]
    quadrants = np.array(
        [[top_left, top - top_left], [left - top_left, total - top - left + top_left]]
    )
    gains = _gain(quadrants).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(hist.shape[:2])
    return (
        gains[row, column],
        _leaf_value(quadrants[:, :, row, column])[
            (rows > row).astype(int), (columns > column).astype(int)
        ],
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + L2_REGULARISATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _leaf_value(sums)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
