"""CSV loading queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from tillroll.sources.tables import read_table, write_table
from tillroll.workspace import scratch_folder
