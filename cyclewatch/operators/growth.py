"""Growth rates and rebased levels, which make series of different units comparable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.functions.columns import ratio_change_pct


def observation_growth(observations: DataFrame, base_date, keys: Sequence[str] = ("economy",)) -> DataFrame:
    """Percent change on the previous observation and on a year earlier, and the value with its base at 100.

    The value of a year earlier is the latest one known by the same day twelve
    months before, however old. The base is the first observation from
    ``base_date`` on. A missing or zero divisor gives NULL. Windows hold one
    series, which has one row a day at most.
    """
    series = [*keys, "series_id"]
    by_date = Window.partitionBy(*series).orderBy("observation_date")
    # Only SQL text can state a range in calendar months.
    year_ago = F.expr(f"last_value(value) OVER (PARTITION BY {', '.join(series)} ORDER BY observation_date "
                      "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '12' MONTH PRECEDING)")
    from_base = F.when(F.col("observation_date") >= F.lit(base_date).cast("date"), F.col("observation_date"))
    base = F.min_by("value", from_base).over(Window.partitionBy(*series))
    return observations.select(
        *series, "observation_date", "value", year_ago.alias("_year_ago"), F.lag("value").over(by_date).alias("_previous"),
        base.alias("_base"),
    ).select(
        *series, "observation_date", "value", ratio_change_pct("value", "_year_ago").alias("value_yoy_pct"),
        ratio_change_pct("value", "_previous").alias("value_mom_pct"),
        (F.try_divide("value", "_base") * 100.0).alias("value_indexed"),
    )
