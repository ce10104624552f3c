"""firmlens: firm-year panel building and study on Apache Spark.

The library screens and deduplicates company fundamentals, links identifiers
across sources with validity, overlap and as-of joins, classifies industries
and restatements, derives gap-aware accrual and analyst-forecast features, and
runs summaries, least-squares regression and forecast evaluation.  Every
operator is a plain function over Spark DataFrames, so Catalyst plans the
whole job and only small results (coefficients, summaries) reach the driver.

Layout:

* ``functions``  column expressions (dates, keys, ratios, industry codes)
* ``operators``  generic operators: group-wise resolution, temporal joins,
  panel neighbours, summaries, regression
* ``sources``    readers and writers: Parquet folders, JDBC, statistical
  package files, table reports and labels
* ``plans``      the domain jobs composed from the operators
* ``streaming``  incremental and streaming maintenance of results
"""

__version__ = "0.1.0"
