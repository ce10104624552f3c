"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from firmlens.session import scratch_path
from firmlens.sources.catalog import stage_table


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path under the session's shared scratch folder."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that what follows doesn't repeat
    its work and a lost executor costs a read instead of a recomputation."""
    return stage_table(df, name)
