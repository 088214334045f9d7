"""Hospital visit analytics on Apache Spark.

`wardtally.reports` runs any analysis on a directory of source tables. The same analyses are available as
DataFrame transformations in `wardtally.plans` and `wardtally.models`. Pipelines that maintain persistent tables
are in `wardtally.jobs` (batch) and `wardtally.streaming`.
"""

__version__ = "0.1.0"
