"""gemrec: retail recommendations and the analytics behind them, as Spark jobs.

From a product catalogue and a table of order lines the package profiles the
data, builds product features, finds similar products by blending a
categorical edit distance with a numeric Euclidean distance, trains and
evaluates ALS collaborative filtering, and answers whole tables of
recommendation requests. Every step is a DataFrame (or MLlib) transformation,
so the same code runs on a laptop session and on a cluster.

Layout:

* ``gemrec.sources``   - declared schemas, table readers and Parquet sinks
* ``gemrec.functions`` - column expressions (signatures, distances, split hash)
* ``gemrec.operators`` - DataFrame -> DataFrame building blocks
* ``gemrec.plans``     - end-to-end jobs (train, serve, batch queries)
* ``gemrec.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
