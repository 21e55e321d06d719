"""tallystream: stateful word counting, topic decoding and keyed state on Spark.

The package is organised by what a data team touches:

* ``functions``  column expressions (word splitting, UTF-8 repair, cell codecs)
* ``sources``    readers for archived topics, generated and replayed sentence streams
* ``operators``  DataFrame-to-DataFrame building blocks (row operators, aggregates,
                 joins, ordered running numbers, user-code hooks, repartitioning)
* ``state``      exactly-once keyed state: hash-store folds, wide-column upserts,
                 versioned state tables
* ``streaming``  Structured Streaming jobs built from the same operators
* ``plans``      named jobs that read a folder of tables and return a DataFrame
"""

__all__ = ["functions", "sources", "operators", "state", "streaming", "plans"]
