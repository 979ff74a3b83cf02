"""Time series preprocessing for forecasting and monitoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from trainyard.functions.core import (
    ColumnOrName,
    as_column,
    exact_share,
    floor_fraction,
)
from trainyard.operators.ordering import with_running_sums, with_trailing_window


@dataclass(frozen=True)
class DailySeries:
    """Transformations for a table with one row per series ``key`` and ``date``.

    Each series has at most 366 rows per year regardless of table size, so ordinary window
    functions are safe here. All transformations share a single shuffle by ``key``.
    """

    key: str
    date: str

    def _days(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy(self.date)

    def over_series(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over a window spanning the whole series."""
        frame = Window.unboundedPreceding, Window.unboundedFollowing
        return aggregate.over(self._days().rowsBetween(*frame))

    def split(self, df: DataFrame, test_share: float = 0.3) -> DataFrame:
        """Add ``split``: 'test' for the last ``ceil(test_share * n)`` days, else 'train'."""
        train_days = floor_fraction(
            self.over_series(count("*")), 1 - exact_share(test_share)
        )
        is_train = row_number().over(self._days()) <= train_days
        return df.withColumn("split", when(is_train, "train").otherwise("test"))

    def scale(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add min-max ``scaled`` values, plus the ``low`` and ``span`` of the training range.

        The range is fitted on training rows only, so test values may fall outside 0..1.
        A constant series scales to 0.
        """
        train_value = when(col("split") == "train", col(value_col))
        low = self.over_series(F.min(train_value))
        high = self.over_series(F.max(train_value))
        range_df = df.withColumns(
            {"low": low, "span": when(high > low, high - low).otherwise(1.0)}
        )
        return range_df.withColumn(
            "scaled", (col(value_col) - col("low")) / col("span")
        )

    @staticmethod
    def unscale(scaled: ColumnOrName) -> Column:
        """Convert a scaled value back to the original units of its series."""
        return as_column(scaled) * col("span") + col("low")

    def lags(self, value_col: str, num_lags: int, keep_last: bool = False) -> Column:
        """Return the previous ``num_lags`` values within the same split, oldest first.

        The result is null if there is too little history. It is also null on the last day of a
        split, unless ``keep_last`` is set.
        """
        window = self._days("split")
        is_complete = row_number().over(window) > num_lags
        if not keep_last:
            is_complete &= lead(self.date).over(window).isNotNull()
        lagged_values = (
            lag(value_col, offset).over(window) for offset in range(num_lags, 0, -1)
        )
        return when(is_complete, array(*lagged_values))


def with_moving_means(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    window_size: int = 30,
) -> DataFrame:
    """Add ``trailing_mean`` over the last ``window_size`` rows and a cumulative ``running_mean``.

    Supports arbitrarily large groups.
    """
    sums_df = with_running_sums(
        df, {"_count": lit(1), "_sum": col(value_col)}, order_by, by
    )
    trailing_df = with_trailing_window(
        sums_df,
        lambda window: {
            "trailing_mean": avg(value_col).over(window.rowsBetween(1 - window_size, 0))
        },
        reach=window_size - 1,
        by=by,
        position="_count",
    )
    return trailing_df.select(
        *df.columns, "trailing_mean", expr("_sum / _count AS running_mean")
    )
