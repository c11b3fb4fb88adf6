"""shoplake: a Spark-native warehouse for an online shop.

The package loads the shop's raw feeds (orders, order lines, clickstream,
shopper profiles, catalog, payments, shipments, exchange rates), builds a
star schema with dimension history and incremental loads, and computes sales,
customer and clickstream reports as lazy DataFrames.

Layout:

* ``sources``   -- declared schemas and readers for raw feeds and export files.
* ``functions`` -- column expressions shared by every job (local time, text
  normalization, JSON checks, percentiles).
* ``operators`` -- reusable DataFrame operators (latest version per key, rule
  validation, as-of lookups, type-2 history, sessionization, sketches,
  connected components, partition-replacing writes).
* ``plans``     -- the warehouse jobs and reports, each a function of a
  ``Tables`` handle.
* ``streaming`` -- Structured Streaming versions of the ingest and live jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
