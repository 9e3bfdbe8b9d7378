"""Capacity planning models for window processing time and traffic volume."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.times import from_period_number, utc_time
from windrow.operators.console import rate_cap
from windrow.operators.traffic import count_records_per_period
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import with_trailing_window
from windrow.plans.ranges import expand_range

# A topic's baseline level is its rolling median over this many minutes.
_LEVEL_MINUTES = 60
# Recent deviations from the baseline: the last minute, plus a low and a high percentile over longer windows.
_ROLLING_FEATURES = {"last": (1, 0.5)} | {
    f"{side}_{minutes}": (minutes, quantile)
    for minutes in (3, 7, 15)
    for side, quantile in (("low", 0.35), ("high", 0.65))
}


def predict_costs(
    reports: DataFrame, runs: DataFrame, train_before: datetime | str
) -> DataFrame:
    """Fit processing time on runs started before ``train_before`` and add ``predicted_ms`` to later runs' reports.

    Load, work per message, threads and machine class have multiplicative effects, so the model is a ridge
    regression in log space. This also minimises relative error and keeps stalls from dominating the fit.
    """
    numeric_features = {
        "log_messages": F.log("processed_messages"),
        "log_threads": F.log(F.greatest("threads", F.lit(1))),
        # Synthetic work only matters once it exceeds the fixed per-message cost, so use several knee points.
        **{
            f"log_delay_{knee}": F.log1p(F.greatest("delay_factor", F.lit(0)) / knee)
            for knee in (100, 1000)
        },
        "throttled": F.col("backpressure").cast("double"),
    }
    # JSON encoding keeps a null machine class distinct from every named class.
    categorical_features = {
        "machine": F.to_json(F.struct("machine_class")),
        "rate_cap": rate_cap(),
    }

    metrics = reports.select(
        "bench_id", "line_no", "processing_ms", "processed_messages"
    )
    valid_metrics = checkpoint_rows(
        metrics.filter((F.col("processing_ms") > 0) & (F.col("processed_messages") > 0))
    )
    report_counts = valid_metrics.groupBy("bench_id").agg(
        F.count("*").alias("run_reports")
    )
    training_cols = {
        "is_training": F.col("started_at") < utc_time(train_before),
        # Weight runs equally regardless of length, since a run's reports share the same settings and machine.
        "weight": 1 / F.col("run_reports"),
    }
    examples = join_lookup(
        valid_metrics, runs.join(report_counts, "bench_id"), ["bench_id"]
    ).withColumns(numeric_features | categorical_features | training_cols)

    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_features]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(categorical_features),
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*numeric_features, *one_hot_cols], outputCol="features"
        ),
        LinearRegression(regParam=0.001, weightCol="weight"),
    ]
    predictions = _fit_and_predict(stages, examples, label=F.log("processing_ms"))
    return predictions.select(
        "bench_id",
        "line_no",
        "processing_ms",
        _round_prediction(F.exp("prediction")).alias("predicted_ms"),
    )


def forecast_traffic(records: DataFrame, train_before: datetime | str) -> DataFrame:
    """Fit on per-minute counts before ``train_before`` and add ``predicted_records`` to each topic's later minutes.

    A single autoregressive model covers all topics. It predicts a minute's deviation from the topic's
    baseline using recent deviations. The log transform makes it apply to topics of any volume, and
    percentile features keep a single spike from inflating subsequent forecasts.
    """
    log_count = F.log1p("records")

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        def rolling_percentile(minutes: int, quantile: float) -> Column:
            return F.percentile(log_count, quantile).over(
                window.rowsBetween(-minutes, -1)
            )

        baseline = rolling_percentile(_LEVEL_MINUTES, 0.5)
        return {"level": baseline} | {
            name: rolling_percentile(*params) - baseline
            for name, params in _ROLLING_FEATURES.items()
        }

    minute_counts = _build_minute_series(records).withColumn(
        "minute_start", from_period_number("period", 60)
    )
    examples = checkpoint_rows(
        with_trailing_window(
            minute_counts, ["topic"], "period", _LEVEL_MINUTES, build_rolling_features
        )
        .fillna(0.0)
        .withColumn("is_training", F.col("minute_start") < utc_time(train_before))
    )
    stages = [
        VectorAssembler(inputCols=list(_ROLLING_FEATURES), outputCol="features"),
        LinearRegression(regParam=0.01, fitIntercept=False),
    ]
    # Exclude a topic from training while its baseline is zero, so topics that start later cannot leak into the model.
    predictions = _fit_and_predict(
        stages, examples, label=F.when(F.col("level") > 0, log_count - F.col("level"))
    )
    predicted_count = F.expm1(F.col("level") + F.col("prediction"))
    forecast = _round_prediction(
        F.when(predicted_count < 0, 0.0).otherwise(predicted_count)
    )
    return predictions.select(
        "topic", "minute_start", "records", forecast.alias("predicted_records")
    )


def _build_minute_series(records: DataFrame) -> DataFrame:
    """Return zero-filled record counts per topic and minute over the time range spanned by all topics."""
    counts = checkpoint_rows(count_records_per_period(records, ["topic"], 60))
    first_period, last_period = (
        F.lit(period).cast("long")
        for period in counts.agg(F.min("period"), F.max("period")).first()
    )
    time_spine = expand_range(
        counts.select("topic").distinct(), first_period, last_period + 1, "period"
    )
    return time_spine.join(counts, ["topic", "period"], "left").fillna({"records": 0})


def _fit_and_predict(stages: list, examples: DataFrame, label: Column) -> DataFrame:
    """Fit the pipeline and add a ``prediction`` to the held-out examples, or null if there are no training rows."""
    train_df = examples.filter("is_training").withColumn("label", label)
    holdout_df = examples.filter(~F.col("is_training"))
    row_count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return holdout_df.withColumn(
            "prediction",
            F.lit((min_label or 0.0) if row_count else None).cast("double"),
        )
    return (
        Pipeline(stages=stages)
        .fit(train_df.dropna(subset="label"))
        .transform(holdout_df)
    )


def _round_prediction(prediction: Column) -> Column:
    """Round off floating-point noise caused by nondeterministic summation order across tasks."""
    return F.round(prediction, 3)
