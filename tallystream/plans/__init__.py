"""Named jobs: each takes a SparkSession and a folder of tables and returns a DataFrame.

Constants ending in ``_SQL`` state, in DuckDB SQL over the same tables, what
the job of the same name returns; the tests compare the two.
"""
