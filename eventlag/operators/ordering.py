"""Ordering of small summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sorted_summary(df: DataFrame, *order) -> DataFrame:
    """Order a summary whose rows are bounded by a vocabulary (categories, years,
    states, reasons), not by data size: one partition, sorted, without the sampling
    pass a global sort needs. Results that grow with the data are not sorted."""
    return df.repartition(1).sortWithinPartitions(*order)
