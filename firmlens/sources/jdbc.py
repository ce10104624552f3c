"""External databases over JDBC.

Connection details always come from the caller; nothing is read from the
environment.  A numeric, date or timestamp column can split the scan into
parallel range queries, one per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(url: str, table: str | None = None, query: str | None = None,
                      partition_column: str | None = None, lower_bound=None, upper_bound=None,
                      num_partitions: int | None = None, fetch_size: int | None = 10_000,
                      options: dict | None = None) -> dict:
    """Reader options for a table or a query, partitioned when asked.

    A query that must be partitioned is wrapped as a derived table in
    ``dbtable`` (the ``query`` option cannot be combined with partitioning).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = {"url": url}
    partitioned = partition_column is not None
    if partitioned:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    if table is not None:
        opts["dbtable"] = table
    elif partitioned:
        opts["dbtable"] = f"({query}) src"
    else:
        opts["query"] = query
    if fetch_size:
        opts["fetchsize"] = str(fetch_size)
    opts.update(options or {})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """Scan a database table or query, in parallel partitions when a
    partition column and its bounds are given.  ``options`` carries the
    caller's credentials and driver settings."""
    opts = jdbc_read_options(url, table, query, partition_column, lower_bound, upper_bound,
                             num_partitions, options=options)
    return spark.read.format("jdbc").options(**opts).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               column_types: str | None = None, options: dict | None = None) -> None:
    """Replace (or append to) a database table.  ``column_types`` declares
    column types the database needs, e.g. ``"gvkey VARCHAR(8)"``."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
