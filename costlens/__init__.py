"""costlens: cloud cost analytics on Spark.

Loads nested billing line items, computes gross cost, credits and net cost by
day, service and project, allocates spend from resource labels, scores daily
costs against a trailing baseline to flag spikes, and renders the tables behind
dashboards and chat alerts, in batch or incrementally as billing files land.

Layout:

* ``functions``  Column expressions (money, dates, credits, labels, text).
* ``sources``    Schemas, table readers and writers, landed-line parsing.
* ``operators``  DataFrame -> DataFrame transformations (the cost views,
                 anomaly scoring, alerts, governance, reports, data quality).
* ``plans``      Named jobs of ``(spark, data_dir)`` that read the tables of a
                 data folder and compose operators into one lazy plan.
* ``streaming``  Incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
