"""emporia: a Spark-native warehouse for marketplace order data.

The package loads raw marketplace exports (orders, items, payments, reviews,
customers, sellers, products, ZIP coordinates and a category lookup), profiles
and audits them, cleans their text, builds a star schema of four dimensions
and three facts, and answers reporting questions on top of it.  Every job is a
function from DataFrames to a DataFrame built from Spark built-ins, so that
Catalyst plans it and the work is spread over the cluster.

Layout:

* ``emporia.sources``   -- fixed source schemas, readers, writers and publishing
* ``emporia.functions`` -- column expressions (text folding, blanks, money, dates)
* ``emporia.operators`` -- table jobs: profiling, audits, cleaning, keys,
  dimensions, facts, checks, reports, geography, estimates, forecasting
* ``emporia.plans``     -- end-to-end jobs that read a source folder
* ``emporia.streaming`` -- Structured Streaming ingest and running aggregates
"""

__version__ = "0.1.0"
