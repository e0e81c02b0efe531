"""candela: market price-series analytics as composable Spark DataFrame jobs.

One long table of daily bars keyed by ``(symbol, date)`` holds every symbol. Each
operator is a ``DataFrame -> DataFrame`` function that Spark partitions by
symbol, so thousands of symbols run in parallel with one shuffle per plan.

Subpackages:

* ``sources``   - feed schemas, landing raw fetches into clean bars, caches, exports.
* ``functions`` - column-level helpers (parsing, labels, calendar fields).
* ``operators`` - indicators, risk, reports, universe joins, ML datasets and models.
* ``plans``     - named end-to-end jobs that read a table folder and return a result.
* ``streaming`` - incremental landing of new feed files with Structured Streaming.
"""

__version__ = "0.1.0"
