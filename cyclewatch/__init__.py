"""cyclewatch: revised macro time series to monthly regimes, on Spark.

The library lands revised observation fetches and equity downloads, keeps the
latest revision of every observation, aligns mixed frequencies on gap-free
monthly panels, classifies each month into a monetary season, a credit phase
and a portfolio stance, and derives indicator monitors, axis caps, defensive
episodes and yield-curve snapshots, with data-quality checks before export.

Every operator is a DataFrame function keyed by entity columns (an economy by
default), so one job covers any number of economies in parallel.
"""

from cyclewatch.params import RegimeParams

__all__ = ["RegimeParams"]
