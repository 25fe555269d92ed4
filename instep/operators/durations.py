"""Extract statistics and duration prediction, based on the source's status records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.functions.flags import SUCCESS, is_true
from instep.functions.times import parse_iso_time
from instep.runtime import materialize

# An extract has a fixed overhead plus a cost per row and byte, so on a log-log scale its duration
# is flat for small extracts and linear for large ones. ln(1 + size / knot) has that shape, and
# the regression weights several knots to locate the transition.
FEATURE_KNOTS = {
    "row_count": (1e2, 1e3, 1e4, 1e5, 1e6),
    "files_size": (1e4, 1e5, 1e6, 1e7, 1e8),
    "files_count": (1.0,),
}
RIDGE_PENALTY = 1e-3
# Shrinkage prior: with this many past extracts, a datastore's offset is half its mean residual.
PRIOR_EXTRACTS = 3
# Keeps predictions finite for sizes far outside the training range.
MAX_LOG_SECONDS = 25.0


def filter_valid_extracts(statuses: DataFrame) -> DataFrame:
    """Keep successful status records with a valid ``ran_at`` and no null or negative metrics."""
    is_valid = (F.col("status") == SUCCESS) & F.col("ran_at").isNotNull()
    for metric in (*FEATURE_KNOTS, "total_duration_in_sec"):
        is_valid &= F.col(metric) >= 0
    return statuses.withColumn("ran_at", parse_iso_time(F.col("run_date"))).filter(
        is_valid
    )


def summarize_extracts(statuses: DataFrame) -> DataFrame:
    """Count extracts and failures per datastore, and total the metrics of successful extracts."""
    succeeded = is_true(F.col("status") == SUCCESS)

    def sum_successful(metric: str) -> Column:
        return F.coalesce(F.sum(F.when(succeeded, F.col(metric))), F.lit(0))

    return statuses.groupBy(F.col("name").alias("datastore_name")).agg(
        F.count("*").alias("extracts"),
        F.count_if(~succeeded).alias("unsuccessful"),
        sum_successful("row_count").alias("reported_rows"),
        sum_successful("files_size").alias("reported_bytes"),
        sum_successful("total_duration_in_sec").alias("total_seconds"),
        F.max(F.when(succeeded, F.col("run_id"))).alias("last_good_run_id"),
    )


def _build_features() -> dict[str, Column]:
    return {
        f"_{metric}_{i}": F.log1p(F.col(metric) / knot)
        for metric, knots in FEATURE_KNOTS.items()
        for i, knot in enumerate(knots)
    }


@dataclass(frozen=True)
class DurationModel:
    """Regression of ln(1 + seconds) on extract size, with an ``offset`` per datastore ``name``."""

    curve: Column
    offsets: DataFrame

    @classmethod
    def fit(cls, extracts: DataFrame) -> DurationModel:
        """Fit on the output of :func:`filter_valid_extracts`. If empty, all predictions are 0."""
        label = F.log1p("total_duration_in_sec")
        features = _build_features()
        curve = F.lit(0.0)
        if not extracts.isEmpty():
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            training = assembler.transform(
                extracts.withColumns({**features, "label": label})
            )
            model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(
                training
            )
            weighted_terms = zip(
                model.coefficients.toArray().tolist(), features.values()
            )
            curve = sum(
                (weight * term for weight, term in weighted_terms),
                F.lit(model.intercept),
            )
        offset = F.sum(label - curve) / (F.count("*") + PRIOR_EXTRACTS)
        offsets = extracts.groupBy("name").agg(offset.alias("offset"))
        return cls(curve, materialize(offsets, "offsets"))

    def predict(self, extracts: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which depends only on an extract's name and sizes."""
        log_seconds = self.curve + F.coalesce("offset", F.lit(0.0))
        clamped = F.least(F.greatest(log_seconds, F.lit(0.0)), F.lit(MAX_LOG_SECONDS))
        joined = extracts.join(self.offsets, "name", "left")
        return joined.select(
            *extracts.columns, F.expm1(clamped).alias("predicted_seconds")
        )
