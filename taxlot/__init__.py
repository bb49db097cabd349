"""taxlot: property-tax analytics on Spark.

The package turns a county's raw property-tax inputs (assessor roll, treasurer
ledger extract, parcel map attributes, a log of tax-page lookups, a ZIP list
and a census-tract crosswalk) into a per-parcel table of tax, tax per acre,
ledger verification, land-use category and census tract, plus reports over it.

Layout:

* ``functions``  Column-level building blocks (normalisation, implied decimals,
  amount extraction, land-use range tables).
* ``operators``  Generic DataFrame operators (latest row per key, bounded
  top-k per group, connected components, keyed lookups).
* ``sources``    Readers and writers (raw tables, CSV, Parquet, per-ZIP folders,
  dBASE attribute tables).
* ``plans``      The pipeline stages and the reports, as DataFrame plans.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       One function per named job, taking ``(spark, data_dir)``.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their tasks, so the package need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
