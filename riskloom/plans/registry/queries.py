"""Queries over ``training_runs``. Only finished runs are included, and only finite metrics are ranked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from riskloom.runtime import materialize, resolve_output_dir
from riskloom.sources.formats import publish_lines, publish_parquet
from riskloom.sources.tables import read_table
