"""Model the typical replication lag from the source to the peer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from mirrorproof.functions.columns import aliased_columns
from mirrorproof.model import DAY_MS, HOUR_MS
from mirrorproof.plans.joins import join_lookup
from mirrorproof.plans.staging import Staged, stage

# Lag factors in fitting order, as SQL expressions over a shipment. The server factor is fitted
# twice because servers are busy at different hours, which biases the first estimate.
HOUR_OF_DAY = f"pmod(ts, {DAY_MS}) DIV {HOUR_MS}"
FACTORS = ("server", HOUR_OF_DAY, "server")

# A factor level with this many shipments has its estimated effect shrunk by half.
SHRINKAGE = 3

# Rounding limits the number of distinct values that the exact median has to track.
MEDIAN_RESIDUAL_SQL = "median(round(ln(lag_ms) - log_lag, 2))"


@dataclass(frozen=True)
class LagModel:
    """Multiplicative lag model: a baseline scaled by server and hour-of-day factors.

    Each factor is fitted as the median residual of the preceding ones, so outliers such as rare
    stalls of hours or days do not skew the prediction.
    """

    typical_log_lag: float
    effects: tuple[tuple[str, Staged], ...] = ()

    @classmethod
    def fit(cls, shipments: DataFrame) -> "LagModel":
        """Fit the model on shipments with a ``server``, a ``ts`` and a positive ``lag_ms``."""
        median_log_lag = (
            cls(0.0)._with_log_lag(shipments).agg(expr(MEDIAN_RESIDUAL_SQL)).first()[0]
        )
        model = cls(median_log_lag or 0.0)
        for factor in FACTORS:
            effects = stage(
                model._with_log_lag(shipments)
                .groupBy(*aliased_columns(level=factor))
                .agg(
                    *aliased_columns(
                        effect=f"{MEDIAN_RESIDUAL_SQL} * count(*) / (count(*) + {SHRINKAGE})"
                    )
                )
            )
            model = cls(model.typical_log_lag, (*model.effects, (factor, effects)))
        return model

    def predict(self, changes: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` using only ``server`` and ``ts``. Unseen servers get no adjustment."""
        predictions = self._with_log_lag(changes)
        return predictions.selectExpr(*changes.columns, "exp(log_lag) AS predicted_ms")

    def _with_log_lag(self, changes: DataFrame) -> DataFrame:
        changes = changes.withColumn("log_lag", lit(self.typical_log_lag))
        for factor, effects in self.effects:
            changes = (
                join_lookup(
                    changes.withColumn("level", expr(factor)),
                    effects,
                    ["level"],
                    "left",
                )
                .withColumn("log_lag", expr("log_lag + coalesce(effect, 0)"))
                .drop("level", "effect")
            )
        return changes


def backtest(shipments: DataFrame, split_ms: int) -> DataFrame:
    """Fit on the shipments written before ``split_ms``, and predict the lag of the later ones."""
    valid_shipments = stage(
        shipments.where("lag_ms > 0").select("edit_id", "server", "ts", "lag_ms")
    ).frame
    model = LagModel.fit(valid_shipments.where(f"ts < {split_ms}"))
    return model.predict(valid_shipments.where(f"ts >= {split_ms}")).drop(
        "server", "ts"
    )
