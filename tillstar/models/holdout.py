"""Train/test splitting and holdout evaluation results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstar.session import create_small_dataframe
from tillstar.storage import write_parquet

HOLDOUT_MODULUS = 5
# Predictions are rounded to this many decimal places so that summation order across tasks does not affect them.
PREDICTION_SCALE = 6


@dataclass(frozen=True, eq=False)
class EvaluationResult:
    """A model's output and holdout metrics. A metric is None if the holdout set is too small to compute it."""

    rows: DataFrame
    figures: dict[str, float | None]

    def write_figures(self, path: str) -> None:
        """Write the metrics to Parquet with ``figure`` and ``value`` columns."""
        rows = [
            (name, None if value is None else float(value))
            for name, value in self.figures.items()
        ]
        write_parquet(
            create_small_dataframe(
                self.rows.sparkSession, rows, "figure string, value double"
            ),
            path,
        )


def is_held_out(id_column: str) -> Column:
    """Return a predicate for holdout rows. Splitting by id keeps the assignment stable as the table grows."""
    return col(id_column) % HOLDOUT_MODULUS == 0
