"""Simple, unoptimized single-machine reference implementations of the training algorithms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from gatehold.columns import ALL_FEATURES, FLIGHT_FEATURES
from gatehold.plans.examples_sql import FLIGHT_EXAMPLES, WEATHER_EXAMPLES
from tests.support.compare import run_sql


class Sample:
    """An in-memory dataset with its rows, feature matrix ``x`` and labels ``y``."""

    def __init__(self, rows: pd.DataFrame, features: Sequence[str]) -> None:
        self.rows = rows.reset_index(drop=True)
        self.features = list(features)
        self.x = rows[self.features].to_numpy()
        self.y = rows["label"].to_numpy()

    def __len__(self) -> int:
        return len(self.rows)

    def where(self, condition: str) -> Sample:
        return Sample(self.rows.query(condition), self.features)

    @property
    def train(self) -> Sample:
        return self.where("flight_year == 2007")

    @property
    def test(self) -> Sample:
        return self.where("flight_year == 2008")


def load_samples(data_dir: str) -> dict[str, Sample]:
    """Load the examples for the three runs with DuckDB, sorted by key."""
    flight_pdf = (
        run_sql(data_dir, f"{FLIGHT_EXAMPLES} ORDER BY 1").to_pandas().assign(obs_id=0)
    )
    weather_pdf = run_sql(data_dir, f"{WEATHER_EXAMPLES} ORDER BY 1, 2").to_pandas()
    return {
        "flight": Sample(flight_pdf, FLIGHT_FEATURES),
        "weather": Sample(weather_pdf, ALL_FEATURES),
        "flight_scaled": standardise(Sample(flight_pdf, FLIGHT_FEATURES)),
    }


def standardise(sample: Sample) -> Sample:
    x_train, rows = sample.train.x, sample.rows.copy()
    rows[sample.features] = (sample.x - x_train.mean(axis=0)) / x_train.std(
        axis=0, ddof=1
    )
    return Sample(rows, sample.features)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def log_loss(sample: Sample, weights: Sequence[float]) -> float:
    margins = sample.x @ np.asarray(weights)
    return np.mean(np.logaddexp(0, margins) - sample.y * margins)


def best_logistic(sample: Sample) -> np.ndarray:
    """Fit logistic regression by iteratively reweighted least squares with a line search."""
    weights = np.zeros(len(sample.features))
    for _ in range(60):
        p = sigmoid(sample.x @ weights)
        std = np.sqrt(np.maximum(p * (1 - p), 1e-30))
        step = np.linalg.lstsq(
            sample.x * std[:, None], (sample.y - p) / std, rcond=1e-10
        )[0]
        candidates = [
            weights + step_size * step for step_size in (0, 1, 2, 0.5, 0.1, 0.01)
        ]
        best_weights = min(
            candidates, key=lambda candidate: log_loss(sample, candidate)
        )
        if log_loss(sample, weights) - log_loss(sample, best_weights) < 1e-13:
            break
        weights = best_weights
    return weights


def svm_steps(
    sample: Sample, max_steps: int = 100, penalty: float = 1, step_size: float = 1
) -> tuple[np.ndarray, int]:
    signed_x = sample.x * (2 * sample.y - 1)[:, None]
    weights = np.zeros(len(sample.features))
    for step in range(1, max_steps + 1):
        learning_rate = step_size * step**-0.5
        neg_gradient = signed_x[signed_x @ weights < 1].sum(axis=0) / len(sample)
        prev_weights = weights
        weights = (1 - learning_rate * penalty) * weights + learning_rate * neg_gradient
        if step > 1 and np.linalg.norm(weights - prev_weights) < 0.001 * max(
            1, np.linalg.norm(weights)
        ):
            break
    return weights, step


def svm_objective(sample: Sample, weights: Sequence[float]) -> float:
    margins = (2 * sample.y - 1) * (sample.x @ np.asarray(weights))
    return np.maximum(0, 1 - margins).mean() + np.dot(weights, weights) / 2


def min_svm_objective(sample: Sample) -> float:
    """Find the minimum by the ellipsoid method, which needs no smoothness or feature scaling."""
    signed_x = sample.x * (2 * sample.y - 1)[:, None]
    dim = len(sample.features)
    centre = np.zeros(dim)
    axes = 2 * np.eye(dim)
    best_objective = 1.0
    for _ in range(50 * dim**2):
        best_objective = min(best_objective, svm_objective(sample, centre))
        cut_normal = axes.T @ (
            centre - (signed_x @ centre < 1) @ signed_x / len(sample)
        )
        if np.linalg.norm(cut_normal) < 1e-5 * best_objective:
            break
        cut_normal /= np.linalg.norm(cut_normal)
        centre = centre - axes @ cut_normal / (dim + 1)
        scale = dim / np.sqrt(dim**2 - 1)
        axes = scale * axes + (dim / (dim + 1) - scale) * np.outer(
            axes @ cut_normal, cut_normal
        )
    return best_objective


def greedy_tree_accuracy(train: Sample, eval_set: Sample, max_depth: int) -> float:
    """Fit an exact greedy Gini tree on ``train`` and return its accuracy on ``eval_set``."""

    def count_correct(
        x: np.ndarray, y: np.ndarray, eval_idx: np.ndarray, remaining_depth: int
    ) -> int:
        split = _find_best_split(x, y) if remaining_depth else None
        if split is None:
            return np.sum(eval_set.y[eval_idx] == (y.mean() > 0.5))
        feature, threshold = split
        train_left = x[:, feature] <= threshold
        eval_left = eval_set.x[eval_idx, feature] <= threshold
        child_masks = ((train_left, eval_left), (~train_left, ~eval_left))
        return sum(
            count_correct(
                x[train_mask], y[train_mask], eval_idx[eval_mask], remaining_depth - 1
            )
            for train_mask, eval_mask in child_masks
        )

    return count_correct(train.x, train.y, np.arange(len(eval_set)), max_depth) / len(
        eval_set
    )


def boosted_margins(
    train: Sample, eval_set: Sample, n_trees: int = 20, max_depth: int = 5
) -> np.ndarray:
    """Return logits for ``eval_set`` from gradient boosting with exact least-squares trees."""
    x = np.vstack([train.x, eval_set.x])
    n_train = len(train)
    margins = np.zeros(len(x))

    def add_tree(
        row_idx: np.ndarray, residuals: np.ndarray, remaining_depth: int
    ) -> None:
        train_idx = row_idx[row_idx < n_train]
        # For real-valued targets, Gini impurity is twice the squared error up to a constant.
        split = (
            _find_best_split(x[train_idx], residuals[train_idx])
            if remaining_depth
            else None
        )
        if split is None:
            margins[row_idx] += residuals[train_idx].mean()
            return
        left_mask = x[row_idx, split[0]] <= split[1]
        for child_mask in (left_mask, ~left_mask):
            add_tree(row_idx[child_mask], residuals, remaining_depth - 1)

    for _ in range(n_trees):
        add_tree(np.arange(len(x)), train.y - sigmoid(margins[:n_train]), max_depth)
    return margins[n_train:]


def gini_impurity(n_rows, n_late):
    return 2 * n_late * (n_rows - n_late) / np.maximum(n_rows, 1)


def _find_best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    best_split = None
    min_impurity = gini_impurity(len(y), y.sum()) - 1e-9
    for feature, values in enumerate(x.T):
        distinct, codes = np.unique(values, return_inverse=True)
        n_left = np.bincount(codes).cumsum()[:-1]
        n_late_left = np.bincount(codes, y).cumsum()[:-1]
        impurities = gini_impurity(n_left, n_late_left) + gini_impurity(
            len(y) - n_left, y.sum() - n_late_left
        )
        if len(impurities) and impurities.min() < min_impurity:
            idx = impurities.argmin()
            best_split = (feature, distinct[idx : idx + 2].mean())
            min_impurity = impurities[idx]
    return best_split


def compute_node_masks(nodes: pd.DataFrame, sample: Sample) -> dict[int, np.ndarray]:
    """Return a mask of the examples reaching each node of one tree output by a training job."""
    masks = {1: np.ones(len(sample), bool)}
    for node in nodes.sort_values("node_no").itertuples():
        if pd.notna(node.feature):
            left_mask = (sample.rows[node.feature] <= node.threshold).to_numpy()
            masks[2 * node.node_no] = masks[node.node_no] & left_mask
            masks[2 * node.node_no + 1] = masks[node.node_no] & ~left_mask
    assert set(masks) == set(nodes.node_no)
    return masks


def tree_predictions(nodes: pd.DataFrame, sample: Sample) -> np.ndarray:
    masks = compute_node_masks(nodes, sample)
    leaves = nodes[nodes.feature.isna()]
    return sum(masks[leaf.node_no] * leaf.prediction for leaf in leaves.itertuples())
