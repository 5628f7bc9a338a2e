"""Jobs that fit, save and apply models of shop activity."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegate.analytics import predictions
from tidegate.analytics.predictions import LinearModel
from tidegate.analytics.segments import cluster_profiles, build_hourly_profiles
from tidegate.analytics.shop import ACTIVITY_WINDOW
from tidegate.functions.durations import Duration, format_interval
from tidegate.operators.ingest import accepted, parse_shop_actions
from tidegate.plans.threads import run_concurrently
from tidegate.sinks.tables import SnapshotTable
from tidegate.sources.feeds import BEHAVIOR_TOPIC, Source

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _PredictionTask:
    """The pipeline steps and output columns of a prediction task."""

    fields: tuple[str, ...]
    examples: Callable[[DataFrame, Duration], DataFrame]
    fit: Callable[[DataFrame], LinearModel]
    predict: Callable[[DataFrame, LinearModel], DataFrame]
    quality: Callable[[DataFrame], Mapping[str, float | None]]
    shown: tuple[str, ...]
    truth: str
    prediction: str


TASKS = {
    "purchases": _PredictionTask(
        fields=("user_id", "behavior"),
        examples=predictions.purchase_examples,
        fit=predictions.fit_purchase_model,
        predict=predictions.with_purchase_score,
        quality=predictions.purchase_quality,
        shown=("user_id", "window_start", "view_cnt", "cart_cnt", "buy_cnt"),
        truth="label",
        prediction="score",
    ),
    "volumes": _PredictionTask(
        fields=("category_id",),
        examples=predictions.volume_examples,
        fit=predictions.fit_volume_model,
        predict=predictions.with_volume_forecast,
        quality=predictions.volume_quality,
        shown=("category_id", "window_start", "cnt"),
        truth="next_cnt",
        prediction="forecast",
    ),
}


def train_model(
    spark: SparkSession,
    task: str,
    source: Source,
    output: str,
    *,
    size: Duration = ACTIVITY_WINDOW,
) -> DataFrame:
    """Train a model for ``task``: predicting the next window's ``purchases`` per user or ``volumes`` per category.

    The most recent 20% of rows form the test set. The model is saved to ``<output>/model``, and its test metrics, along
    with those of a naive baseline, to ``<output>/quality``. Returns all rows with their predictions.
    """
    if task not in TASKS:
        raise ValueError(f"task must be one of {list(TASKS)}, got {task!r}")
    task_spec = TASKS[task]
    examples = predictions.split_train_test_by_time(
        _load_examples(spark, task_spec, source, size)
    )
    model = task_spec.fit(examples.filter(~col("is_test")))
    predictions_df = task_spec.predict(examples, model)
    model_table = SnapshotTable(spark, f"{output}/model")
    metrics, _ = run_concurrently(
        spark,
        lambda: task_spec.quality(predictions_df.filter("is_test")),
        lambda: model_table.write(
            model.as_table(spark), task=task, size=format_interval(size)
        ),
    )
    _log.info("quality of the %s model on held-out rows: %s", task, metrics)
    metric_cols = (
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    SnapshotTable(spark, f"{output}/quality").write(
        spark.range(1, numPartitions=1).select(*metric_cols)
    )
    return predictions_df.select(
        *task_spec.shown, task_spec.truth, "is_test", task_spec.prediction
    )


def apply_model(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Score new shop actions with the model saved under ``output`` and write to ``<output>/predictions``."""
    model_table = SnapshotTable(spark, f"{output}/model")
    model = LinearModel.from_table(model_table.read())
    task_spec = TASKS[model_table.notes()["task"]]
    predictions_df = task_spec.predict(
        _load_examples(spark, task_spec, source, model_table.notes()["size"]), model
    )
    predictions_table = SnapshotTable(spark, f"{output}/predictions")
    predictions_table.write(
        predictions_df.select(*task_spec.shown, task_spec.prediction)
    )
    return predictions_table.read()


def _load_examples(
    spark: SparkSession, task_spec: _PredictionTask, source: Source, size: Duration
) -> DataFrame:
    return task_spec.examples(
        accepted(
            parse_shop_actions(BEHAVIOR_TOPIC.read(spark, source), task_spec.fields)
        ),
        size,
    )


def segment_users(
    spark: SparkSession, source: Source, output: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster users by their hourly activity profiles and save the centroids to ``<output>/clusters``."""
    actions = accepted(
        parse_shop_actions(BEHAVIOR_TOPIC.read(spark, source), ["user_id"])
    )
    assignments, centroids = cluster_profiles(build_hourly_profiles(actions), clusters)
    SnapshotTable(spark, f"{output}/clusters").write(centroids)
    return assignments.select(
        "user_id", "records", "peak_hour", "cluster_id", "distance"
    )
