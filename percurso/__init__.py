"""percurso: batch analytics over public-sector travel and expense records, on Spark.

The package loads ``;``-separated Latin-1 CSV exports of trips, legs, tickets and
payments into a raw layer, cleans them into typed silver tables, checks them against the
declared key, referential and range rules, and publishes ranked gold results.

Layout:

* ``functions`` - ``Column -> Column`` cleaning functions (amounts, dates, keys, headers).
* ``operators`` - reusable ``DataFrame -> DataFrame`` operators (deduplication, exact
  distributed ranking, skew-aware joins, constraint checks, surrogate ids, graph labels).
* ``sources``   - readers and writers: raw tables, CSV deliveries, the layer table store.
* ``plans``     - the travel jobs themselves: silver, gold, analytics, quality, ingest.
* ``streaming`` - Structured Streaming versions of the ingest and running totals.
"""

__version__ = "0.1.0"
