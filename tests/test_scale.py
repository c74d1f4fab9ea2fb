"""Scalability tests covering physical plans, size limits and data skew."""

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from gatehold import runtime
from gatehold.models import store
from gatehold.operators.features import filter_years
from gatehold.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    measure_bytes,
)
from gatehold.operators.running import with_ordered_slices
from gatehold.plans import (
    comparisons,
    delays,
    delays_sql,
    evaluation,
    evaluation_sql,
    examples,
    experiments,
    training,
)
from gatehold.sources.csv_files import read_flights
from gatehold.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.support.failures import simulate_shuffle_loss
from tests.support.tables import (
    make_flight,
    make_weather_report,
    write_lines,
    write_tables,
)


@pytest.fixture
def skewed(spark):
    """Return flights where a third of the rows share the same origin airport."""
    return spark.range(30_000).selectExpr(
        "id AS record_id", "IF(id % 3 = 0, 0, id % 97) AS origin"
    )


@pytest.mark.parametrize(
    "job",
    [
        examples.flight_examples,
        examples.scaled_weather_examples,
        examples.join_weather_by_date,
        examples.join_prior_weather,
        evaluation.score_linear_models,
    ],
)
def test_flights_are_scanned_once_without_shuffles_or_python_udfs(
    spark, small_dir, job
):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("FileScan parquet [record_id") == 1
    assert " Exchange " not in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(examples.flight_examples(spark, small_dir))
    assert "EqualTo(cancelled,0)" in plan and "In(origin" in plan
    assert "tail_num" not in plan and "received_at" not in plan
    assert plan.count("RLIKE(dep_time") == plan.count("RLIKE(flight_month") == 1


def test_year_filter_prunes_partitions(spark, small_dir, tmp_path):
    table_dir = tmp_path / "flights.parquet"
    read_table(spark, small_dir, "flights").write.partitionBy("flight_year").parquet(
        str(table_dir)
    )
    train_df = filter_years(examples.flight_examples(spark, str(tmp_path)), 2007)
    shutil.rmtree(table_dir / "flight_year=2008")
    assert (
        train_df.count()
        == filter_years(examples.flight_examples(spark, small_dir), 2007).count()
    )


def test_file_name_filter_skips_other_files(spark, tmp_path):
    write_lines(tmp_path / "new.csv", [make_flight(1)])
    processed_path = write_lines(tmp_path / "finished.csv", [make_flight(2)])
    flights_df = read_flights(spark, str(tmp_path)).where(
        "file_name IN ('new.csv', 'newer.csv')"
    )
    Path(processed_path).unlink()
    assert flights_df.count() == 1


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, skewed):
    lookup_df = spark.range(97).selectExpr(
        "id AS airport", "struct(repeat('x', 1000) AS name) AS s"
    )
    size_bytes = measure_bytes(lookup_df)
    assert size_bytes > 97 * 1000
    for limit, strategy in (
        (size_bytes, "BroadcastHashJoin"),
        (size_bytes - 1, "SortMergeJoin"),
    ):
        configure({BROADCAST_LIMIT_SETTING: str(limit)})
        joined_df = lookup_join(skewed, lookup_df, {"origin": "airport"})
        assert strategy in get_physical_plan(joined_df) and joined_df.count() == 30_000


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_spread_across_partitions(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(97), {"origin": "id"})
    partition_ids_df = joined_df.select(spark_partition_id().alias("slice_no"))
    for df in (partition_ids_df, with_ordered_slices(skewed, ["origin", "record_id"])):
        assert (
            max(size for _, size in df.groupBy("slice_no").count().collect())
            < 30_000 / 5
        )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "job", [delays.knock_on_chains, evaluation.accuracy_gain_bootstrap]
)
def test_results_are_unchanged_after_partial_shuffle_loss(spark, messy_dir, job):
    result_df = job(spark, messy_dir)
    expected = result_df.collect()
    assert simulate_shuffle_loss(spark) > 0
    assert_same_rows(result_df.collect(), expected, tolerance=0)


def test_oversized_model_table_raises_instead_of_loading(spark, small_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_TREE_NODES", 1000)
    with pytest.raises(ValueError, match="more than 1,000 tree nodes"):
        store.ModelStore.in_tables(spark, small_dir).trees()


def test_models_over_limit_are_scored_in_batches(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_LINEAR_MODELS", 3)
    monkeypatch.setattr(store, "MAX_TREE_NODES", 70)
    metrics_df = evaluation.classification_metrics(spark, messy_dir)
    assert_matches_sql(metrics_df, messy_dir, evaluation_sql.CLASSIFICATION_METRICS)


def test_airport_models_over_limit_are_fitted_in_batches(spark, messy_dir, monkeypatch):
    unbatched_df = experiments.logistic_per_airport(spark, messy_dir).drop("weights")
    monkeypatch.setattr(experiments, "MAX_SEGMENTS", unbatched_df.count() - 1)
    assert_same_rows(
        experiments.logistic_per_airport(spark, messy_dir).drop("weights"), unbatched_df
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.paired_model_test,
        evaluation.accuracy_gain_bootstrap,
        comparisons.publish_models,
    ],
)
def test_model_batching_preserves_comparisons_and_releases(
    spark, tmp_path, monkeypatch, job
):
    data_dir = write_tables(
        tmp_path,
        flights=[
            make_flight(n, f"200{7 + n % 2}-01-05", dep_delay=str(5 * n))
            for n in range(7)
        ],
        weather=[make_weather_report(1), make_weather_report(2, "2008-01-05")],
        linear_models=[(f"model{n}", 1.0 - n, [0.0, 0.0, 0.3]) for n in range(5)],
        tree_nodes=[("always", 0, 1, None, None, 1.0)],
    )
    unbatched_rows = job(spark, data_dir).collect()
    monkeypatch.setattr(store, "MAX_LINEAR_MODELS", 4)
    assert len(unbatched_rows) >= 10
    assert_same_rows(job(spark, data_dir), unbatched_rows)


def test_airport_holdout_folds_over_limit_run_in_batches(spark, small_dir, monkeypatch):
    unbatched_rows = experiments.airport_holdout(spark, small_dir).collect()
    monkeypatch.setattr(experiments, "MAX_FOLDS", 4)
    assert_same_rows(experiments.airport_holdout(spark, small_dir), unbatched_rows)


def test_delay_chains_use_two_shuffles_and_range_partition_only_skewed_days(
    spark, messy_dir, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(delays.knock_on_chains(spark, messy_dir))
    assert plan.count(" Exchange ") == 2 and "Not(EqualTo(carrier,))" in plan
    monkeypatch.setattr("gatehold.operators.chains.CROWDED_LEGS", 3)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    range_partitioned_df = delays.knock_on_chains(spark, messy_dir)
    assert "rangepartitioning" in get_physical_plan(range_partitioned_df)
    assert_matches_sql(range_partitioned_df, messy_dir, delays_sql.KNOCK_ON_CHAINS)


def test_training_unpersists_cached_data(spark, small_dir):
    training.fit_decision_tree(spark, small_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark, tmp_path):
    runtime.get_shared_folder(spark)
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        with runtime.scratch_folder(spark, "test") as folder:
            assert list(tmp_path.iterdir()) == [Path(folder)]
    assert list(tmp_path.iterdir()) == []


def test_cluster_requires_checkpoint_dir():
    yarn_session = mock.Mock()
    yarn_session.conf.get.return_value = (
        yarn_session.sparkContext.getCheckpointDir.return_value
    ) = None
    yarn_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(yarn_session)
