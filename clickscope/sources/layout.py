"""Tables laid out so that a lookup by either of two columns reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.session import new_work_dir


def _slice_of(column: Column, bounds: list[float]) -> Column:
    """How many of ``bounds`` lie below the value; null counts as below all."""
    above = F.lit(0)
    for bound in sorted(set(bounds)):
        above = above + F.coalesce((column > bound).cast("int"), F.lit(0))
    return above


def write_clustered(df: DataFrame, first: str, second: str, files: int = 64) -> str:
    """Write ``df`` into at most ``files`` new files and return their folder.

    Both columns are cut into slices of about equal size, and a file holds one slice of
    each: of ``files`` files, a lookup by one column reads about the square root. Within a
    file rows are sorted, so that Parquet skips most of it. ``df`` itself stays as it is.
    """
    slices = int(files ** 0.5)
    keys = {name: F.col(name).cast("double") for name in (first, second)}
    shares = [i / slices for i in range(1, slices)]
    bounds = df.select(*[key.alias(name) for name, key in keys.items()]).approxQuantile([first, second], shares, 0.005)
    cells = [_slice_of(key, cuts) for key, cuts in zip(keys.values(), bounds)]
    path = new_work_dir(df.sparkSession, "clustered")
    (
        df.repartitionById(slices * slices, (cells[0] * slices + cells[1]).cast("int"))
        .sortWithinPartitions(first, second).write.parquet(path)
    )
    return path


def read_clustered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
