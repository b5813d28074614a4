"""Named queries: functions that take a SparkSession and a directory of input tables.

By default, a query that writes data uses a new scratch directory and returns what it wrote. To
keep the output, call the underlying job with your own directory.
Queries that write tables or models save them to the `output` directory if one is given.
"""
