"""Monthly sales analytics on Spark.

Loads the market feed (a fact table with product and region dimensions,
delivered as monthly snapshots) and the company's ERP feed, cleans them by
column type, and builds monthly reports: cubes with running totals and
period-over-period changes, shares, rankings, data-quality checks, snapshot
handling, streaming refreshes and a few statistical models.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
publishers), ``operators`` (reusable DataFrame transformations), ``plans``
(the jobs, one function per report taking a session and a data folder) and
``streaming`` (incremental versions of the jobs).
"""

__version__ = "0.1.0"
