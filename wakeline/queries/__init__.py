"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory is a store or holds plain ``<table>.parquet`` datasets. Queries that also write tables
take an ``output`` location, which defaults to a new path under the checkpoint directory. The
``sql`` directory holds equivalent single-node SQL, which the tests use as a reference.
"""

# Default robot pair for the queries.
FIRST_ROBOT = "Vexmoor"
SECOND_ROBOT = "Quillop"
