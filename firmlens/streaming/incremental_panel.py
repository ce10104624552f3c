"""Keep the saved fundamentals panel current as raw batches arrive.

Every rule of the panel works within one fiscal year: the latest period end
is chosen per (firm, fiscal year), ambiguity is judged per (security, fiscal
year), and links and industry labels do not depend on the batch.  So a batch
can only change the panel rows of the fiscal years it contains, and the
maintenance job recomputes exactly those years from all stored raw rows of
those years, then replaces those year partitions of the saved panel.

Progress is recorded per batch after the panel is updated.  A batch is
identified by its id and an order-independent fingerprint of its rows:
applying the same content again is skipped, replacing a batch's content
re-applies it (touching the years of both the old and the new rows), and a
run stopped at any point is resumed by applying the batches again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.plans.fundamentals import FUNDAMENTAL_COLUMNS, fundamentals_stages
from firmlens.session import path_exists
from firmlens.sources.catalog import stage_table
from firmlens.sources.tables import SCHEMAS

PANEL_COLUMNS = [*FUNDAMENTAL_COLUMNS, "permno", "linkdt", "linkenddt", "ffic12"]
RAW_COLUMNS = [c.strip().split(" ")[0] for c in SCHEMAS["firm_annual_raw"].split(",")]
LOG_SCHEMA = "batch_id string, rows bigint, hash string, fyears array<int>, seq bigint, token string"


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent hash sum of a batch."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"] or 0)


class IncrementalPanel:
    """A fundamentals panel maintained batch by batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, firm_annual: DataFrame, links: DataFrame,
                 ranges: DataFrame):
        self.spark = spark
        self.root = root
        self.firm_annual = firm_annual
        self.links = links
        self.ranges = ranges
        self.raw_dir = os.path.join(root, "raw")
        self.panel_dir = os.path.join(root, "panel")
        self.log_dir = os.path.join(root, "applied")

    # -- progress log --------------------------------------------------------------
    # The log is a Parquet table appended to once per applied batch; each
    # append is one committed file, so a crash leaves either the whole entry
    # or none.  The latest entry of a batch id (highest sequence) counts.
    def applied(self, batch_id: str) -> dict | None:
        if not path_exists(self.spark, self.log_dir):
            return None
        rows = (self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
                .where(F.col("batch_id") == batch_id)
                .agg(F.max_by(F.struct("rows", "hash", "fyears"), "seq").alias("e")).collect())
        e = rows[0]["e"] if rows else None
        return None if e is None else {"rows": e["rows"], "hash": e["hash"], "fyears": list(e["fyears"])}

    def _record(self, batch_id: str, fp: tuple[int, int], years: list[int]) -> None:
        seq = 0
        if path_exists(self.spark, self.log_dir):
            seq = (self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
                   .agg(F.max("seq")).collect()[0][0] or 0) + 1
        entry = [(batch_id, fp[0], str(fp[1]), years, seq, uuid.uuid4().hex)]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)

    # -- storage ---------------------------------------------------------------------
    def _batch_path(self, batch_id: str) -> str:
        return os.path.join(self.raw_dir, f"batch={batch_id}")

    def _stored_raw(self) -> DataFrame | None:
        if not path_exists(self.spark, self.raw_dir):
            return None
        return (self.spark.read.schema(SCHEMAS["firm_annual_raw"] + ", batch string")
                .parquet(self.raw_dir).drop("batch"))

    @staticmethod
    def _years(df: DataFrame) -> set[int]:
        return {r[0] for r in df.select("fyear").where(F.col("fyear").isNotNull()).distinct().collect()}

    # -- maintenance -----------------------------------------------------------------
    def apply_batch(self, batch_id: str, rows: DataFrame) -> bool:
        """Merge one batch into the saved panel; False if already applied."""
        rows = rows.select(*RAW_COLUMNS)
        fp = fingerprint(rows)
        done = self.applied(batch_id)
        if done and done["rows"] == fp[0] and done["hash"] == str(fp[1]):
            return False
        years = self._years(rows)
        old = self._batch_path(batch_id)
        if path_exists(self.spark, old):
            years |= self._years(self.spark.read.schema(SCHEMAS["firm_annual_raw"]).parquet(old))
        if done:
            years |= set(done["fyears"])
        # The years are noted before anything is replaced: should this stop
        # half-way, applying the batch again rebuilds them all.
        self._record(batch_id, (-1, 0), sorted(years))
        # The batch's stored rows are replaced; the panel years of both the old
        # and the new content are then rebuilt from all stored rows.
        rows.write.mode("overwrite").parquet(old)
        self._rebuild_years(sorted(years))
        self._record(batch_id, fp, sorted(years))
        return True

    def _rebuild_years(self, years: list[int]) -> None:
        if not years:
            return
        raw = self._stored_raw()
        part = raw.where(F.col("fyear").isin(years))
        panel = stage_table(fundamentals_stages(part, self.firm_annual, self.links, self.ranges).panel, "panel_years")
        (panel.select(*PANEL_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("fyear").parquet(self.panel_dir))
        written = self._years(panel)
        # Years whose panel rows all disappeared get an empty partition.
        for y in years:
            if y not in written and path_exists(self.spark, os.path.join(self.panel_dir, f"fyear={y}")):
                empty = self.spark.createDataFrame([], panel.select(*PANEL_COLUMNS).drop("fyear").schema)
                empty.write.mode("overwrite").parquet(os.path.join(self.panel_dir, f"fyear={y}"))

    def panel(self) -> DataFrame:
        """The saved panel, in the batch panel's column order."""
        if not path_exists(self.spark, self.panel_dir):
            schema = fundamentals_stages(self._empty_raw(), self.firm_annual, self.links, self.ranges).panel.schema
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.panel_dir).select(*PANEL_COLUMNS) \
            .withColumn("fyear", F.col("fyear").cast("int")).select(*PANEL_COLUMNS)

    def _empty_raw(self) -> DataFrame:
        return self.spark.createDataFrame([], self.spark.read.schema(SCHEMAS["firm_annual_raw"]).schema)
