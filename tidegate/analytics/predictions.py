"""Linear models that predict user purchases and category volume one window ahead.

Models are trained on earlier windows and evaluated on later ones. Features use no data past the row's own window.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    tanh,
    unix_micros,
    when,
    zeroifnull,
)

from tidegate.analytics.shop import behavior_counts
from tidegate.functions.durations import Duration, window_size_micros
from tidegate.functions.times import timestamp_literal, window_index
from tidegate.operators.running import sum_before, with_running_columns
from tidegate.operators.windows import aggregate_windows
from tidegate.plans.scratch import Stored
from tidegate.plans.threads import run_concurrently

_TRAINING_PERCENT = 80
_RECENCY_STEPS = 10
_HISTORY_WINDOWS = 48
_TRAILING_WINDOWS = (1, 2, 8, _HISTORY_WINDOWS)

# Outlier threshold: a window at this multiple of its category's typical count gets a sample weight of 0.5.
FLOOD_FACTOR = 10


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def margin(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        values = {"intercept": self.intercept, **self.weights}
        return spark.range(1, numPartitions=1).select(
            *(lit(value).alias(name) for name, value in values.items())
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        weights = df.first().asDict()
        return cls(weights.pop("intercept"), weights)


def split_train_test_by_time(examples: DataFrame) -> DataFrame:
    """Materialize ``examples`` and add ``is_test``, true if at least 80% of rows have an earlier ``window_start``."""
    materialized = Stored(examples)
    window_counts = with_running_columns(
        materialized.df.groupBy("window_start").count(),
        [],
        ["window_start"],
        earlier=sum_before("count"),
    )
    is_test_window = col("earlier") * 100 >= materialized.rows * _TRAINING_PERCENT
    [(cutoff_micros,)] = (
        window_counts.filter(is_test_window)
        .agg(unix_micros(F.min("window_start")))
        .collect()
    )
    return materialized.df.withColumn(
        "is_test",
        (col("window_start") >= timestamp_literal(cutoff_micros)).eqNullSafe(True),
    )


def _range_window(key: str, size: Duration, start: int, end: int) -> WindowSpec:
    """Build a per-key range frame over window offsets ``start`` to ``end``. Even a hot key has one row per window."""
    return (
        Window.partitionBy(key)
        .orderBy(window_index("window_start", size))
        .rangeBetween(start, end)
    )


def _rolling_sum(
    value_col: str, key: str, size: Duration, start: int, end: int
) -> Column:
    return zeroifnull(F.sum(value_col).over(_range_window(key, size, start, end)))


def _fit(
    estimator: LogisticRegression | LinearRegression,
    training: DataFrame,
    feature_cols: list[str],
) -> LinearModel:
    model = estimator.fit(
        training.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


_PURCHASE_FEATURES = [
    "log_views",
    "log_favs",
    "log_carts",
    "log_buys",
    "recency",
    "recency_squared",
    "recent_cart",
]


def purchase_examples(actions: DataFrame, size: Duration) -> DataFrame:
    """Build behavior counts and features per non-null user and window. ``label`` marks a buy in the next window."""
    last_action = F.max("event_time").alias("last_action")
    user_windows = aggregate_windows(
        actions.dropna(subset="user_id"),
        ["user_id"],
        size,
        *behavior_counts(),
        last_action,
    )
    elapsed_fraction = (
        unix_micros("last_action") - unix_micros("window_start")
    ) / window_size_micros(size)
    recency = floor(elapsed_fraction * _RECENCY_STEPS) / _RECENCY_STEPS
    features = [
        *(
            log1p(count_col)
            for count_col in ("view_cnt", "fav_cnt", "cart_cnt", "buy_cnt")
        ),
        recency,
        recency * recency,
        when(col("cart_cnt") > col("buy_cnt"), recency).otherwise(0.0),
    ]
    label = (_rolling_sum("buy_cnt", "user_id", size, 1, 1) > 0).cast("int")
    return user_windows.withColumns(
        {**dict(zip(_PURCHASE_FEATURES, features)), "label": label}
    ).drop("window_end", "last_action")


def fit_purchase_model(training: DataFrame) -> LinearModel:
    """Fit a logistic regression. Duplicate examples become one weighted row, so each iteration scans fewer rows."""
    weighted_examples = Stored(
        training.groupBy(*_PURCHASE_FEATURES, "label").agg(count("*").alias("weight")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if weighted_examples.metrics["lowest"] == weighted_examples.metrics["highest"]:
        # The training set is empty or has a single class, so fall back on the prior that carts precede purchases.
        return LinearModel(-3.0, {"log_carts": 1.0})
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=30, tol=1e-4
    )
    return _fit(estimator, weighted_examples.df, _PURCHASE_FEATURES)


def with_purchase_score(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``score``, the predicted probability of a purchase in the next window."""
    return examples.withColumn("score", 1 / (1 + exp(-model.margin())))


def purchase_quality(scored: DataFrame) -> dict[str, float]:
    """Return the ROC AUC of the model and of a baseline that ranks by cart count."""
    score_counts = Stored(
        scored.groupBy(
            "score", col("cart_cnt").cast("double").alias("carts"), "label"
        ).count()
    )
    if not score_counts.rows:
        return {"auc": float("nan"), "baseline_auc": float("nan")}

    def roc_auc(score_col: str) -> float:
        return BinaryClassificationEvaluator(
            rawPredictionCol=score_col, weightCol="count"
        ).evaluate(score_counts.df)

    auc, baseline_auc = run_concurrently(
        scored.sparkSession, lambda: roc_auc("score"), lambda: roc_auc("carts")
    )
    return {"auc": auc, "baseline_auc": baseline_auc}


_VOLUME_FEATURES = [
    "damped_cnt",
    "closing_cnt",
    *(f"trailing_{n}" for n in _TRAILING_WINDOWS),
]


def volume_examples(
    actions: DataFrame, size: Duration, flood_factor: float = FLOOD_FACTOR
) -> DataFrame:
    """Build total, last-quarter and trailing count features per category and window, with the label ``next_cnt``.

    A single burst of duplicates would dominate the squared loss. Features are therefore soft-clipped at
    ``flood_factor`` times the category's typical count, and an example's ``weight`` decays as its counts exceed that.
    Both adjustments depend only on ratios, so scaling a feed's volume by 100 scales its forecasts by 100.
    """
    size_micros = window_size_micros(size)
    in_last_quarter = (
        pmod(unix_micros("event_time"), lit(size_micros)) >= 0.75 * size_micros
    )
    count_exprs = count("*").alias("cnt"), count_if(in_last_quarter).alias(
        "closing_cnt"
    )
    window_counts = aggregate_windows(
        actions.dropna(subset="category_id"), ["category_id"], size, *count_exprs
    )
    lookback_window = _range_window("category_id", size, -_HISTORY_WINDOWS, 0)
    outlier_threshold = col("flood_level")
    rolling_cols = {
        "flood_level": flood_factor * exp(avg(log("cnt")).over(lookback_window)),
        "recent_peak": F.max("cnt").over(lookback_window),
        "next_cnt": _rolling_sum("cnt", "category_id", size, 1, 1),
    }
    damped_cols = {
        "damped_cnt": outlier_threshold * tanh(col("cnt") / outlier_threshold),
        "closing_cnt": outlier_threshold * tanh(col("closing_cnt") / outlier_threshold),
        "weight": 1
        / (1 + (greatest("recent_peak", "next_cnt") / outlier_threshold) ** 4),
    }
    trailing_cols = {
        f"trailing_{n}": _rolling_sum("damped_cnt", "category_id", size, -n, -1)
        for n in _TRAILING_WINDOWS
    }
    return (
        window_counts.withColumns(rolling_cols)
        .withColumns(damped_cols)
        .withColumns(trailing_cols)
    )


def fit_volume_model(training: DataFrame) -> LinearModel:
    """Fit a weighted ridge regression in one pass. Fall back to a no-change forecast if ``training`` is empty."""
    if training.isEmpty():
        return LinearModel(0.0, {"cnt": 1.0})
    estimator = LinearRegression(
        labelCol="next_cnt", weightCol="weight", regParam=1e-3, solver="normal"
    )
    return _fit(estimator, training, _VOLUME_FEATURES)


def with_volume_forecast(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``forecast``, the predicted count for the next window."""
    return examples.withColumn("forecast", greatest(model.margin(), lit(0.0)))


def volume_quality(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the forecast and of a naive no-change baseline."""
    rmse_exprs = [
        sqrt(avg((col(prediction_col) - col("next_cnt")) ** 2)).alias(name)
        for name, prediction_col in (("rmse", "forecast"), ("baseline_rmse", "cnt"))
    ]
    return forecasts.agg(*rmse_exprs).first().asDict()
