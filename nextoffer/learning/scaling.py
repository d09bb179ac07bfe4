"""Customer feature scaling. The features are heavy-tailed counts, so models use ln(1 + x)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, when, zeroifnull

from nextoffer.operators.features import FEATURES


def log_features() -> list[Column]:
    """Return ln(1 + x) of each customer feature."""
    return [log1p(name) for name in FEATURES]


@dataclass(frozen=True)
class Scaler:
    """Standardises the log features to mean 0 and population standard deviation 1."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, customers: DataFrame) -> "Scaler":
        """Compute the mean and standard deviation of each log feature over ``customers``."""
        means = [avg(value) for value in log_features()]
        # Floating-point error can give a constant feature a standard deviation just above zero.
        stddevs = [when(F.min(v) < F.max(v), stddev_pop(v)) for v in log_features()]
        stats = [array(*map(zeroifnull, values)) for values in (means, stddevs)]
        return cls(*customers.agg(*stats).first())

    def vector(self) -> Column:
        """Return the scaled features as an array column; constant features become 0."""
        return array(
            *[
                (value - mean) / stddev if stddev else lit(0.0)
                for value, mean, stddev in zip(
                    log_features(), self.means, self.deviations
                )
            ]
        )
