"""Tests for approximate quantiles and bootstrap estimates against directly computed statistics."""

from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from gatehold.columns import ALL_FEATURES
from gatehold.plans import delays, evaluation, profiles
from gatehold.plans.evaluation_sql import SCORE_LINEAR_MODELS
from gatehold.plans.examples_sql import JOIN_WEATHER_BY_DATE
from tests.support.brute_force import load_samples
from tests.support.compare import assert_same_rows, run_sql


def assert_near_quantile(estimate, values, probability):
    assert estimate in values
    assert np.mean(values < estimate) <= probability + 0.002
    assert np.mean(values <= estimate) >= probability - 0.002


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_delay_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = (
        run_sql(data_dir, JOIN_WEATHER_BY_DATE)
        .to_pandas()
        .groupby(["origin", "day_type"])
    )
    rows = delays.delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups.groups)
    for row in rows:
        values = groups.get_group(row[:2]).dep_delay.to_numpy()
        assert row.n_flights == len(values)
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, values, probability)


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir"])
def test_bin_edges_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = load_samples(data_dir)["weather"].train
    edges_pdf = (
        profiles.feature_bin_edges(spark, data_dir).toPandas().sort_values("edge_no")
    )
    assert set(edges_pdf.feature) == set(ALL_FEATURES) and set(edges_pdf.n_train) == {
        len(train)
    }
    for feature, group in edges_pdf.groupby("feature"):
        assert (
            list(group.edge_no) == list(range(1, 100))
            and group.edge.is_monotonic_increasing
        )
        for edge_no, edge in zip(group.edge_no, group.edge):
            assert_near_quantile(edge, train.rows[feature].to_numpy(), edge_no / 100)


def test_bootstrap_matches_clustered_standard_error(spark, sample_dir, samples):
    scored_pdf = (
        run_sql(sample_dir, SCORE_LINEAR_MODELS)
        .to_pandas()
        .merge(samples["weather"].rows)
    )
    scored_pdf["right"] = scored_pdf.prediction == scored_pdf.label
    blocks = scored_pdf.groupby(["origin", "date_key", "model_name"])
    n_correct = blocks.right.sum().unstack()
    block_sizes = blocks.size().unstack().iloc[:, 0]

    rows = evaluation.accuracy_gain_bootstrap(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(n_correct.columns, 2))
    for row in rows:
        correct_diff = n_correct[row.model_b] - n_correct[row.model_a]
        gain = correct_diff.sum() / block_sizes.sum()
        std_error = (
            np.linalg.norm(correct_diff - gain * block_sizes) / block_sizes.sum()
        )
        assert (row.n_blocks, row.gain) == (len(block_sizes), approx(gain))
        assert row.std_error == approx(std_error, rel=0.3)
        assert (row.low, row.high) == approx(
            (gain - 1.96 * std_error, gain + 1.96 * std_error), abs=std_error
        )


def test_bootstrap_does_not_depend_on_partitioning(spark, request, messy_dir):
    expected = evaluation.accuracy_gain_bootstrap(spark, messy_dir).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        evaluation.accuracy_gain_bootstrap(spark, messy_dir), expected, tolerance=0
    )


@pytest.mark.parametrize(
    "job",
    [
        delays.delay_quantiles,
        profiles.feature_bin_edges,
        evaluation.accuracy_gain_bootstrap,
    ],
)
def test_empty_flights_table_returns_no_estimates(spark, no_flights_dir, job):
    assert job(spark, no_flights_dir).collect() == []
