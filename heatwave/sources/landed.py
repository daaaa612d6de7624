"""Reading files landed in a folder, as lines with their file position.

Landed lines have the columns (path, line_no, value, landed).  Two layouts
of a landing folder are read:

* ``text``: the raw comma-separated files.  Each file is read whole (files
  are small batches from gateways) and cut into lines, so line numbers are
  exact; ``landed`` is the file's modification time.
* ``lines``: Parquet batches that already hold landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A stream of files ignores those older than this, counted from the newest one
# seen.  Ten years keeps files that land late; seen paths are remembered as long.
MAX_FILE_AGE = "3650d"

LINE_COLUMNS = ["path", "line_no", "value", "landed"]
LINES_SCHEMA = "path string, line_no bigint, value string, landed timestamp"


def _lines_of_files(files: DataFrame) -> DataFrame:
    """Cut whole-file text into lines, dropping a final empty line after the
    last line feed as line readers do."""
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed"),
        F.posexplode(F.split(body, "\n", -1)).alias("_i", "value"),
    ).select("path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "value", "landed")


def read_landed(spark: SparkSession, folder: str, layout: str = "text", streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines under ``folder``, batch or as a stream of new files."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if streaming else spark.read
    if max_files_per_trigger and streaming:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if layout == "text":
        files = reader.option("wholetext", "true").option("recursiveFileLookup", "true")
        files = files.format("text").load(folder)
        return _lines_of_files(files.select("value", "_metadata"))
    if layout == "lines":
        return reader.schema(LINES_SCHEMA).parquet(folder).select(*LINE_COLUMNS)
    raise ValueError(f"unknown landing layout {layout!r}")
