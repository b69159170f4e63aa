"""Reading and writing the headed CSV extracts a run delivers.

CSV cells are read as text and cast by declared name and type (names match in any
case); a cell that does not parse becomes NULL instead of failing the whole load.
Writing quotes fields RFC-4180 style, writes NULL as an empty field and an empty
string as "", so a folder reads back to exactly the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources.tables import SCHEMAS

CSV_OPTIONS = {"header": "true", "escape": '"', "dateFormat": "yyyy-MM-dd",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_extract(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """One extract from headed CSV files under ``path``, conformed to the table's declared schema.

    Large files are split over tasks unless ``multi_line`` allows line breaks inside of quoted fields."""
    raw = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).option("inferSchema", "false").csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in SCHEMAS[table].fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)).alias(f.name))
    wanted = {f.name.lower() for f in SCHEMAS[table].fields}
    extra = [F.col(f"`{c}`") for c in raw.columns if c.lower() not in wanted]
    return raw.select(*cols, *extra)


def write_extract(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Write rows as headed CSV under ``path``, replacing what was there, in a folder per value of ``partition``."""
    df.write.mode("overwrite").partitionBy(*[partition] * bool(partition)).options(**CSV_OPTIONS).csv(path)
