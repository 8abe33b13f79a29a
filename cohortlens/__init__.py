"""cohortlens: cohort analytics for municipal capital expenditure on Spark.

The library turns raw workbook rows into a typed fact table and answers the
questions a capex dashboard asks of it: cohort KPIs, regional rollups,
rankings, distributions, side-by-side comparisons, coordinate enrichment and
declarative JSON views.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the work
scales with the cluster.

Modules:

* ``cohortlens.sources``   - reading, typing and writing tables
* ``cohortlens.functions`` - column expressions (number parsing, labels, formats)
* ``cohortlens.operators`` - filters, aggregates, rankings, joins, profiling
* ``cohortlens.plans``     - composite reports, view specs and batch jobs
* ``cohortlens.streaming`` - incremental ingest and rollups
"""

__version__ = "0.1.0"
