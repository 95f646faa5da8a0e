"""Predict a load's grade using linear regression on bird count and transit time, plus a per-farm offset.

The model is fitted by least squares with a ridge penalty on the farm offsets, so offsets for farms with few loads
shrink toward zero. Per-farm sums eliminate the offsets from the normal equations. A single aggregation therefore
yields the exact weights for any number of farms, and the offsets remain in a distributed DataFrame.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import match_key
from feedyard.operators.lookup import lookup_join

TARGET_COLUMN = "grade_a_percent"
FEATURE_COLUMNS = ("bird_count", "transit_minutes")

# Ridge penalty on farm offsets, equivalent to giving each farm this many extra loads with zero residual.
FARM_PRIOR_LOADS = 0.5
# Features are clamped to this many interquartile ranges (IQRs) beyond the quartiles, so typos cannot distort the fit.
OUTLIER_IQR_MULTIPLIER = 3
QUARTILE_ACCURACY = 1_000

Quartiles = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class GradeModel:
    """A fitted model, holding the quartiles for feature scaling, the regression weights and the per-farm offsets."""

    quartiles: Quartiles
    weights: Sequence[float]
    farm_offsets: DataFrame

    def predict(self, loads: DataFrame) -> DataFrame:
        """Add ``predicted_percent``. Missing features are imputed with the median; unseen farms get a zero offset."""
        linear_term = sum(
            weight * feature
            for weight, feature in zip(
                self.weights, _scaled_features(self.quartiles), strict=True
            )
        )
        with_offsets = lookup_join(
            loads.withColumn("_farm", _farm_key()), self.farm_offsets, ["_farm"]
        )
        prediction = _clamp_percent(linear_term + F.coalesce("_offset", F.lit(0.0)))
        return with_offsets.select(
            *loads.columns, prediction.alias("predicted_percent")
        )


def fit_grade_model(loads: DataFrame) -> GradeModel:
    """Fit the model on loads with a non-null grade."""
    training_df = loads.dropna(subset=TARGET_COLUMN)
    quartile_row = training_df.select(
        *[
            F.percentile_approx(name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
            for name in FEATURE_COLUMNS
        ]
    ).first()
    quartiles = {
        name: values or [0, 0, 0]
        for name, values in zip(FEATURE_COLUMNS, quartile_row, strict=True)
    }

    terms = [*_scaled_features(quartiles), _clamp_percent(F.col(TARGET_COLUMN))]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    farm_stats = training_df.groupBy(_farm_key().alias("_farm")).agg(
        *[F.sum(terms[i] * terms[j]).alias(f"sum_{i}_{j}") for i, j in index_pairs]
    )
    term_sums = [F.col(f"sum_0_{j}") for j in range(len(terms))]
    regularized_count = term_sums[0] + FARM_PRIOR_LOADS

    totals = farm_stats.select(
        *[
            F.sum(
                F.col(f"sum_{i}_{j}") - term_sums[i] * term_sums[j] / regularized_count
            )
            for i, j in index_pairs
        ]
    ).first()
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, totals, strict=True):
        moments[i, j] = moments[j, i] = total or 0.0
    weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-10)[
        0
    ].tolist()

    residual_sum = term_sums[-1] - sum(
        weight * total for weight, total in zip(weights, term_sums[:-1], strict=True)
    )
    return GradeModel(
        quartiles,
        weights,
        farm_stats.select("_farm", (residual_sum / regularized_count).alias("_offset")),
    )


def _scaled_features(quartiles: Quartiles) -> list[Column]:
    """Return the intercept term, followed by each feature clamped, centered on its median and scaled by its IQR."""
    features = [F.lit(1.0)]
    for name, (q1, median, q3) in quartiles.items():
        iqr = float(q3 - q1) or 1.0
        value = F.coalesce(F.col(name).cast("double"), F.lit(float(median)))
        clamped = F.least(
            F.greatest(value, F.lit(q1 - OUTLIER_IQR_MULTIPLIER * iqr)),
            F.lit(q3 + OUTLIER_IQR_MULTIPLIER * iqr),
        )
        features.append((clamped - median) / iqr)
    return features


def _farm_key() -> Column:
    return match_key(F.col("farm_name"))


def _clamp_percent(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))
