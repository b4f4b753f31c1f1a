"""Built-in queries. Each takes a SparkSession and the directory of Parquet inputs.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package as an
independent reference implementation, and the tests compare the two results.
"""
