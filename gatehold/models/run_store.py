"""Save and load trained runs, including everything needed for inference.

The root folder is a published ``ModelStore`` of the unscaled runs. Its ``scaled`` subfolder is a
second store for the runs that use standardised features. ``runs`` has one row of training
statistics per run. ``settings.json`` records the shared training settings and is written last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from gatehold.models.linear import LinearModel
from gatehold.models.runs import FittedRun, Run
from gatehold.models.store import ModelStore
from gatehold.operators.scaling import Scaler
from gatehold.runtime import map_concurrently
from gatehold.settings import Settings
from gatehold.sources.folder import Folder
from gatehold.sources.tables import create_local_dataframe

_RUNS_SCHEMA = (
    "model string, feature_set string, scaled boolean, n_train bigint, weights array<double>,"
    " n_trees int, depth int, means array<double>, stds array<double>"
)
_SETTINGS_FILE = "settings.json"


def store_runs(
    spark: SparkSession,
    fitted_runs: Sequence[FittedRun],
    settings: Settings,
    folder: str,
) -> None:
    """Write the runs to a new folder."""

    def publish_models(scaled: bool) -> None:
        matching_runs = [fit for fit in fitted_runs if fit.run.scaled == scaled]
        models = {
            fit.run.name: replace(fit.model, inputs=fit.run.features)
            for fit in matching_runs
        }
        ModelStore.empty(spark).merged_with(models).publish(
            _get_store_path(folder, scaled)
        )

    runs_df = create_local_dataframe(
        spark, map(_build_run_summary, fitted_runs), _RUNS_SCHEMA
    )
    runs_df.coalesce(1).write.parquet(f"{folder}/runs")
    map_concurrently(spark, publish_models, [False, True])
    Folder(spark, folder).publish_text(_SETTINGS_FILE, settings.to_json())


def describe_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored run: training size, weights or tree shape, and scaler statistics."""
    return spark.read.schema(_RUNS_SCHEMA).parquet(f"{folder}/runs")


def load_runs(spark: SparkSession, folder: str) -> tuple[list[FittedRun], Settings]:
    """Load the stored runs and their settings. Predictions match the original models exactly."""
    settings = Settings.from_json(Folder(spark, folder).read_text(_SETTINGS_FILE))
    stores = [
        ModelStore.published_at(spark, _get_store_path(folder, scaled))
        for scaled in (False, True)
    ]
    models = {
        name: model for store in stores for (_, name), model in store.all().items()
    }
    fitted_runs = []
    for row in describe_runs(spark, folder).collect():
        run = Run(row.model, row.feature_set, row.scaled)
        scaler = (
            Scaler(run.features, tuple(row.means), tuple(row.stds))
            if run.scaled
            else None
        )
        model = replace(
            models[run.name], inputs=scaler.expressions() if scaler else run.features
        )
        fitted_runs.append(FittedRun(run, model, row.n_train, scaler))
    return fitted_runs, settings


def _get_store_path(folder: str, scaled: bool) -> str:
    return f"{folder}/scaled" if scaled else folder


def _build_run_summary(fit: FittedRun) -> tuple:
    if isinstance(fit.model, LinearModel):
        model_summary = list(fit.model.weights), None, None
    else:
        model_summary = (
            None,
            fit.model.n_trees,
            max(node.depth for node in fit.model.nodes),
        )
    scaler_stats = (fit.scaler.means, fit.scaler.stds) if fit.scaler else (None, None)
    return *astuple(fit.run), fit.n_train, *model_summary, *scaler_stats
