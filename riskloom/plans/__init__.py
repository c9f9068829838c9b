"""Built-in queries and jobs, one package per domain.

Every public function in a ``queries`` module takes a SparkSession and an input table directory and returns a DataFrame.
Those that also write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a query holds the equivalent plain DuckDB SQL, and the tests compare the two results.
"""
