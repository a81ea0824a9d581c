"""Landed CSV click files: parse by each file's own header, validate, quarantine.

Input is a table of raw lines (``file_name``, ``line_no``, ``line``), either the
line table the landing process keeps or the lines of CSV files read with
:func:`read_landed_files`. Line 1 of every file is its header and names the columns,
so files with different layouts (with or without ``click_id``) mix freely.

Parsing is plain Spark: the header travels to each line through a window over the
file (files are a few thousand lines, so a file is a natural unit of work), fields
are split with a regular expression that respects double quotes, and each column is
found by its name's position in the header. Validation rules, in order:

- ``field_count``: the line has a different number of fields than its header;
- ``bad_integer``: ``click_id``, ``ip``, ``app``, ``device``, ``os`` or ``channel`` is
  neither empty nor an optional minus and decimal digits fitting 64 bits;
- ``bad_time``: ``click_time`` or ``attributed_time`` is neither empty nor a real
  ``yyyy-MM-dd HH:mm:ss`` time (read as UTC);
- ``bad_label``: ``is_attributed`` is neither empty, ``0`` nor ``1``.

No trimming: a field with spaces is invalid. Empty fields and columns missing from a
file's header are null. Empty lines are neither clicks nor bad lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.time import parse_utc_time
from clickscope.sources.tables import read_if_exists

CLICK_FIELDS = [
    "click_id",
    "ip",
    "app",
    "device",
    "os",
    "channel",
    "click_time",
    "attributed_time",
    "is_attributed",
]
INTEGER_FIELDS = ["click_id", "ip", "app", "device", "os", "channel"]
TIME_FIELDS = ["click_time", "attributed_time"]

# A comma separates fields only when an even number of double quotes follows it.
# Possessive quantifiers keep the search from recursing on lines full of quotes.
_FIELD_SPLIT = ',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_INTEGER = r"^-?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every CSV file below ``path``: ``file_name``, ``line_no`` (1-based), ``line``.

    Each file is read whole (landed files are small) so that line numbers are exact.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("text")
    )
    body = F.regexp_replace("text", r"\r?\n\z", "")
    numbered = F.transform(
        F.split(body, r"\r?\n", -1),
        lambda line, i: F.struct((i + 1).cast("long").alias("line_no"), line.alias("line")),
    )
    return files.select("file_name", F.explode(numbered).alias("l")).select(
        "file_name", "l.line_no", "l.line"
    )


def _unquote(field: Column) -> Column:
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """A CSV line as an array of fields, double-quoted fields unquoted.

    Lines without a double quote, nearly all of them, take a plain split.
    """
    quoted = F.transform(F.split(line, _FIELD_SPLIT, -1), _unquote)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def _with_headers(lines: DataFrame) -> DataFrame:
    """Attach the file's header (text and fields) and the previous line's text.

    The header's field array is itself a window output, so conditions pushed into
    later filters refer to it instead of splitting the header text again.
    """
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.col("line_no") == 1
    return lines.withColumns(
        {
            "header": F.max(F.when(first, F.col("line"))).over(whole_file),
            "header_fields": F.max(F.when(first, F.split("line", ",", -1))).over(whole_file),
            "prev_line": F.lag("line").over(in_file),
        }
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind (header, empty, valid, bad), reason and raw fields.

    Adds ``kind``, ``reason`` (for bad lines), ``header``, ``prev_line`` and one
    string column ``f_<name>`` per click field (null when empty or absent).
    """
    # Split before the window: later filters then refer to the ``fields`` column
    # instead of repeating the quote-aware split in every pushed-down condition.
    df = _with_headers(lines.withColumn("fields", split_fields(F.col("line"))))
    raw = {}
    for name in CLICK_FIELDS:
        pos = F.array_position("header_fields", name).cast("int")
        value = F.when(pos > 0, F.try_element_at("fields", pos))
        raw[f"f_{name}"] = F.when(value != "", value)
    df = df.withColumns(raw)

    def any_of(names, bad) -> Column:
        # an empty (null) field is never bad
        checks = [F.col(f"f_{n}").isNotNull() & bad(F.col(f"f_{n}")) for n in names]
        return F.greatest(*[F.coalesce(c, F.lit(False)) for c in checks])

    bad_int = any_of(
        INTEGER_FIELDS, lambda v: ~v.rlike(_INTEGER) | v.try_cast("long").isNull()
    )
    bad_time = any_of(TIME_FIELDS, lambda v: ~v.rlike(_TIME) | parse_utc_time(v).isNull())
    bad_label = F.coalesce(~F.col("f_is_attributed").isin("0", "1"), F.lit(False))
    reason = (
        F.when(F.size("fields") != F.size("header_fields"), F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
        .when(bad_time, F.lit("bad_time"))
        .when(bad_label, F.lit("bad_label"))
    )
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(reason.isNull(), F.lit("valid"))
        .otherwise(F.lit("bad"))
    )
    return df.withColumns({"kind": kind}).withColumn(
        "reason", F.when(F.col("kind") == "bad", reason)
    )


def typed_clicks(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid lines as typed click rows (``file_name``, ``line_no``, the click fields and ``keep``)."""
    cols = [F.col("file_name"), F.col("line_no")]
    for name in INTEGER_FIELDS:
        cols.append(F.col(f"f_{name}").cast("long").alias(name))
    for name in TIME_FIELDS:
        cols.append(parse_utc_time(F.col(f"f_{name}")).alias(name))
    cols.append(F.col("f_is_attributed").cast("int").alias("is_attributed"))
    return classified.where(F.col("kind") == "valid").select(*cols, *keep)


def distinct_clicks(classified: DataFrame) -> DataFrame:
    """Valid lines as typed click rows, each click once however often it was delivered.

    Rows with the same ``click_id`` are one click. Rows without one are the same click if
    their lines and their files' headers are equal in text. The first by file name and
    line number stays.
    """
    clicks = typed_clicks(classified, keep=("header", "line"))
    fields = [c for c in clicks.columns if c not in ("header", "line")]
    no_id = F.col("click_id").isNull()
    same = [F.col("click_id").alias("id"), F.when(no_id, F.col("header")).alias("h"), F.when(no_id, F.col("line")).alias("l")]
    return clicks.groupBy(*same).agg(F.min(F.struct(*fields)).alias("first")).select("first.*")


def bad_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: lines that cannot become clicks, with the first reason found."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


def file_summary(classified: DataFrame) -> DataFrame:
    """Per file: header, line counts by kind, repeated data lines, click_id presence."""
    data = F.col("kind").isin("valid", "bad")
    return classified.groupBy("file_name").agg(
        F.max("header").alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "valid").alias("valid_lines"),
        F.count_if(F.col("kind") == "bad").alias("bad_lines"),
        F.count_if(F.col("kind") == "empty").alias("empty_lines"),
        F.count_if(data & (F.col("line") == F.col("prev_line"))).alias("repeated_lines"),
        F.max(F.array_contains("header_fields", "click_id")).alias("has_click_id"),
    )


_INT_RANGE = (-(2**31), 2**31 - 1)


def infer_column_types(classified: DataFrame) -> DataFrame:
    """Infer each file's column types from its values, as a CSV reader with inference does.

    Per (file, column): the narrowest of ``int``, ``bigint``, ``double``,
    ``timestamp``, ``boolean`` that fits every non-empty value, else ``string``; a
    column with no values is ``string``. Only lines whose field count matches the
    header can be aligned with its columns.
    """
    aligned = classified.where(
        F.col("kind").isin("valid", "bad") & (F.size("fields") == F.size("header_fields"))
    )
    cells = aligned.select(
        "file_name",
        F.posexplode(F.arrays_zip("header_fields", "fields")).alias("pos", "cell"),
    ).select(
        "file_name",
        (F.col("pos") + 1).alias("position"),
        F.col("cell.header_fields").alias("column_name"),
        F.col("cell.fields").alias("value"),
    ).where(F.col("value") != "")
    as_long = F.col("value").try_cast("long")
    is_long = F.col("value").rlike(r"^[+-]?[0-9]+$") & as_long.isNotNull()
    is_int = is_long & as_long.between(*_INT_RANGE)
    is_double = F.col("value").try_cast("double").isNotNull()
    is_time = F.try_to_timestamp("value").isNotNull()
    is_bool = F.lower("value").isin("true", "false")
    stats = cells.groupBy("file_name", "position", "column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(is_int).alias("n_int"),
        F.count_if(is_long).alias("n_long"),
        F.count_if(is_double).alias("n_double"),
        F.count_if(is_time).alias("n_time"),
        F.count_if(is_bool).alias("n_bool"),
    )
    n = F.col("values")
    inferred = (
        F.when(F.col("n_int") == n, "int")
        .when(F.col("n_long") == n, "bigint")
        .when(F.col("n_double") == n, "double")
        .when(F.col("n_time") == n, "timestamp")
        .when(F.col("n_bool") == n, "boolean")
        .otherwise("string")
    )
    headers = classified.where(F.col("line_no") == 1).select(
        "file_name",
        F.posexplode("header_fields").alias("pos", "column_name"),
    ).select("file_name", (F.col("pos") + 1).alias("position"), "column_name")
    return headers.join(stats, ["file_name", "position", "column_name"], "left").select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        "column_name",
        inferred.alias("inferred_type"),
        F.coalesce(n, F.lit(0)).alias("non_empty_values"),
    )


class LandedClickIngest:
    """Restartable ingest of landed click lines into a click table and a quarantine.

    Layout below ``root``:

    - ``clicks/run_id=<id>/``: typed click rows of the files a run processed;
    - ``quarantine/run_id=<id>/``: their bad lines with a reason;
    - ``manifest/``: one row per committed file (``file_name``, ``run_id``).

    A run takes every file not yet in the manifest, writes its outputs under a new
    run id, and commits by appending its files to the manifest last. Readers only
    see runs named in the manifest, so a run that stops midway leaves nothing
    visible, and a rerun takes each file exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clicks_path = f"{self.root}/clicks"
        self.quarantine_path = f"{self.root}/quarantine"
        self.manifest_path = f"{self.root}/manifest"

    def _manifest(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.manifest_path, "file_name string, run_id string")

    def run(self, lines: DataFrame) -> str:
        """Ingest every not yet committed file of ``lines``; return the run id."""
        run_id = uuid.uuid4().hex
        manifest = self._manifest()
        todo = lines if manifest is None else lines.join(
            manifest.select("file_name").distinct(), "file_name", "left_anti"
        )
        classified = classify_lines(todo).withColumn("run_id", F.lit(run_id))
        classified = classified.persist()
        try:
            (
                typed_clicks(classified).withColumn("run_id", F.lit(run_id))
                .write.mode("append").partitionBy("run_id").parquet(self.clicks_path)
            )
            (
                bad_lines(classified).withColumn("run_id", F.lit(run_id))
                .write.mode("append").partitionBy("run_id").parquet(self.quarantine_path)
            )
            self._commit(classified.select("file_name", "run_id").distinct())
        finally:
            classified.unpersist()
        return run_id

    def _commit(self, files: DataFrame) -> None:
        """Record the run's files as done; the last write of a run."""
        files.write.mode("append").parquet(self.manifest_path)

    def _committed(self, path: str, schema: str) -> DataFrame:
        manifest = self._manifest()
        empty = self.spark.createDataFrame([], schema)
        if manifest is None:
            return empty
        data = read_if_exists(self.spark, path, schema + ", run_id string")
        if data is None:
            return empty
        # By file, not by run: a manifest may have been cut short while it was written.
        return data.join(manifest, ["run_id", "file_name"], "left_semi").select(*empty.columns)

    def clicks(self) -> DataFrame:
        return self._committed(
            self.clicks_path,
            "file_name string, line_no bigint, click_id bigint, ip bigint, app bigint, "
            "device bigint, os bigint, channel bigint, click_time timestamp, "
            "attributed_time timestamp, is_attributed int",
        )

    def quarantine(self) -> DataFrame:
        return self._committed(
            self.quarantine_path, "file_name string, line_no bigint, line string, reason string"
        )
