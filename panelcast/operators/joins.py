"""Joins with tables that are usually small but grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from panelcast.session import checkpoint


def join_small(big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "left") -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` stored first, so that Spark plans with its real size.

    Group tables such as (body type, year) means have a handful of rows, but
    nothing guarantees it. Below ``spark.sql.autoBroadcastJoinThreshold``
    Spark sends the stored table to every task and leaves ``big`` where it
    is; above, it shuffles both sides and splits skewed partitions.
    """
    if big.isStreaming or small.isStreaming:
        return big.join(small, on, how)
    return big.join(checkpoint(small), on, how)
