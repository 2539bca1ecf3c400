"""vireo: mining user-item interactions and event streams with Spark.

The package is a set of plain DataFrame functions.  The caller owns the
SparkSession; only scalars (counts, convergence flags, grid scores) ever
reach the driver.

Layout:

* ``sources``   -- declared schemas, positional readers, quarantining loaders,
                   CSV / text report writers.
* ``functions`` -- column-expression helpers (hashes, parsing, text).
* ``operators`` -- relational building blocks: rating aggregates, frequent
                   itemsets, set-similarity joins, LSH, recommendation,
                   evaluation and graph analytics.
* ``streaming`` -- Structured Streaming jobs over post and id feeds.
* ``plans``     -- end-to-end jobs that read the named tables of a data
                   folder and compose the operators.
"""

__all__ = ["session"]
