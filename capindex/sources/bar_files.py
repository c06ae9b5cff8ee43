"""Per-stock bar files: headered CSV in the stored bar layout.

Each file holds the bars of one stock, columns in the stored order (id, the
four prices, volume, stock_id, observation_date), dates written as
``yyyy-MM-dd 00:00:00`` and missing values as empty fields. The files are
read with the stored schema; nothing is inferred, so a stray value turns into
a null (or fails the read in ``FAILFAST`` mode) instead of changing a column
type. File order and row order inside a file carry no meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capindex.schemas import STOCK_BARS

BAR_FILE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The file layout: the stored columns, the date read as a midnight timestamp.
BAR_FILE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType() if f.name == "observation_date" else f.dataType, True)
        for f in STOCK_BARS.fields
    ]
)


def read_bar_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Every bar of every file under ``path`` (searched recursively), as
    stored bars. Files are split across tasks like any CSV input, so the scan
    grows with the number and size of the files, not with one stock."""
    raw = (
        spark.read.schema(BAR_FILE_SCHEMA)
        .option("header", "true")
        .option("mode", mode)
        .option("timestampNTZFormat", BAR_FILE_TIME_FORMAT)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    return raw.withColumn("observation_date", F.to_date("observation_date"))
