"""Feature standardization using statistics from the training set only."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.errors import require_columns
from tickerloom.functions.numbers import quoted
from tickerloom.sources import files


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding the ordered feature names and each feature's mean and divisor.

    The divisor is the population standard deviation.
    """

    features: list[str]
    means: list[float | None]
    divisors: list[float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit in one pass. Constant features get divisor 1; empty input gives None statistics."""
        # One small aggregate per feature runs far faster than a single very wide one.
        exploded = train_df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, features))}))"
        )
        # Merging partial variances can give a constant feature a standard deviation just above 0.
        stddev_expr = F.when(F.min("col") < F.max("col"), F.stddev_pop("col"))
        means = [None] * len(features)
        divisors = [None] * len(features)
        for index, mean, stddev in (
            exploded.groupBy("pos").agg(F.avg("col"), stddev_expr).collect()
        ):
            means[index], divisors[index] = mean, stddev or 1.0
        return cls(list(features), means, divisors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Read a scaler written by `save`."""
        return cls(**json.loads(files.read_text(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature order, means and divisors as one JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with standardized values, imputing NULL as 0 first."""
        return df.withColumns(dict(zip(self.features, map(F.expr, self._scaled(df)))))

    def vector(self, df: DataFrame) -> Column:
        """Return an array column of the standardized features, selected by name in fitted order."""
        return F.expr(f"array({', '.join(self._scaled(df))})")

    def scale(self, values: Sequence[Sequence[float]]) -> list[list[float]]:
        """Standardize in-memory values of each feature with the same arithmetic as `vector`."""
        return [
            [(value - mean) * (1 / divisor) for value in feature_values]
            for feature_values, mean, divisor in zip(values, self.means, self.divisors)
        ]

    def missing_count(self) -> Column:
        """Count the features in each row that are NULL and therefore imputed as 0."""
        return F.expr(
            " + ".join(f"int({quoted(name)} IS NULL)" for name in self.features)
        )

    def _scaled(self, df: DataFrame) -> list[str]:
        require_columns(df.columns, self.features, "the model input")
        # Division adds a zero check per feature, making the generated code too long to optimize.
        return [
            (
                "double(NULL)"
                if mean is None
                else f"(coalesce({quoted(name)}, 0) - double('{mean}')) * double('{1 / divisor}')"
            )
            for name, mean, divisor in zip(self.features, self.means, self.divisors)
        ]
