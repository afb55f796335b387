"""CSV in and out.

Two ways in:

* ``read_csv`` reads CSV files from storage with Spark's own reader.
* ``parse_csv_text`` parses CSV files that landed as text in a table column
  (one row per file): a regular expression tells where records end, and
  Spark's ``from_csv`` reads them.

Both follow the same conventions: a header record, comma separated fields,
LF or CRLF line ends, quoted fields that may hold commas, line breaks (kept as
written) and doubled quotes, and the missing-value tokens of
``kirana.functions.missing`` read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.missing import MISSING_TOKENS, null_tokens

# A record runs from the start of a line over its fields; quoted ones may hold
# line breaks. Possessive quantifiers keep long quoted reviews from being re-read.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?:[^,"\r\n][^,\r\n]*+)?)'
RECORD_PATTERN = r"(?<=^|\n)" + _FIELD + r"(?:," + _FIELD + r")*+"
LINE_BREAKS = "\r\n"

_INTEGER = r"^\s*[+-]?[0-9]+([.]0*)?\s*$"
_NUMBER = r"^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"

# Writer and reader settings that keep values intact: quotes are doubled,
# white space is never trimmed, fields may span lines.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "maxRecordsPerFile": "50000",  # one task reads a file whole, as its fields may span lines
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def with_fields(rows: DataFrame, record: Column, name: str, most: int) -> DataFrame:
    """``rows`` with the fields of a CSV record by position: an array of ``most`` texts, null beyond its last."""
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"}
    schema = ", ".join(f"f{i} string" for i in range(most))
    # Parsed in a step of its own, so that taking it apart does not parse it again.
    return rows.withColumn(name, F.from_csv(record, schema, options)).withColumn(name, F.array(*(F.col(f"{name}.f{i}") for i in range(most))))


def _strict_number(text: Column, pattern: str, target: str, via: str, name: str) -> Column:
    bad = F.raise_error(F.concat(F.lit(f"not a number in column {name}: "), text))
    return (
        F.when(text.isNull(), F.lit(None).cast(target))
        .when(~text.rlike(pattern), bad)
        .otherwise(F.trim(text).cast(via).cast(target))
    )


def typed_field(text: Column, dtype: T.DataType, name: str) -> Column:
    """Cast field text to ``dtype``; a number that does not parse fails the job.

    Integers may carry a trailing ``.0``, as spreadsheet exports write them.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return _strict_number(text, _INTEGER, dtype.simpleString(), "decimal(38,6)", name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _strict_number(text, _NUMBER, dtype.simpleString(), dtype.simpleString(), name)
    return text.cast(dtype)


def parse_csv_text(
    files: DataFrame,
    schema: T.StructType,
    content: str = "content",
    file_key: str = "file_name",
    most_columns: int = 50,
) -> DataFrame:
    """Parse CSV files held as text, one file per row of ``files``.

    Returns one row per data record: ``file_key``, ``record_no`` (1-based
    position among the file's data records), then the ``schema`` columns,
    matched to the file's header by name (a column the header lacks is null).
    Fields equal to a missing-value token are null; other text is kept
    exactly, spaces included. Blank lines are skipped. A file with text that
    belongs to no record (a quote that never closes, text after a closing one)
    or with more than ``most_columns`` columns fails the job with its name
    instead of losing anything.
    """
    name = F.coalesce(F.col(file_key), F.lit("unnamed file"))
    found = F.regexp_extract_all(F.col(content), F.lit(RECORD_PATTERN), 0)
    per_file = files.select(F.col(file_key), F.col(content), found.alias("_found"))
    # What the records leave of a well-formed file is line breaks.
    kept, whole = (F.length(F.translate(text, LINE_BREAKS, "")) for text in (F.array_join("_found", ""), F.col(content)))
    broken = F.raise_error(F.concat(F.lit("not well-formed CSV: "), name))
    per_file = per_file.select(
        F.col(file_key), F.when(kept == whole, F.filter("_found", lambda r: r != "")).otherwise(broken).alias("_records")
    )
    per_file = with_fields(per_file, F.get("_records", F.lit(0)), "_header", most_columns + 1)
    too_wide = F.raise_error(F.concat(F.lit(f"more than {most_columns} columns: "), name))
    header = F.when(F.get("_header", F.lit(most_columns)).isNull(), F.col("_header")).otherwise(too_wide)
    places = F.array(*(F.array_position(header, f.name).cast("int") for f in schema))
    rows = per_file.select(F.col(file_key), places.alias("_places"), F.posexplode("_records").alias("_no", "_record"))
    rows = with_fields(rows.where("_no > 0").withColumnRenamed("_no", "record_no"), F.col("_record"), "_fields", most_columns)
    texts = [null_tokens(F.get("_fields", F.get("_places", F.lit(i)) - 1)).alias(f"_text_{i}") for i in range(len(schema))]
    typed = [typed_field(F.col(f"_text_{i}"), f.dataType, f.name).alias(f.name) for i, f in enumerate(schema)]
    return rows.select(F.col(file_key), "record_no", *texts).select(F.col(file_key), "record_no", *typed)


def infer_types(text: DataFrame) -> T.StructType:
    """Column types for an all-text DataFrame whose missing values are already null.

    A column is ``bigint`` when every present value is an integer (a
    trailing ``.0`` allowed), ``double`` when every present value is a
    number, and ``string`` otherwise; a column with no value stays ``string``.
    One aggregation over the data decides every column at once.
    """
    checks = []
    for i, c in enumerate(text.columns):
        value = F.col(c)
        checks.append(F.count(value).alias(f"present_{i}"))
        checks.append(F.count_if(value.isNotNull() & ~value.rlike(_INTEGER)).alias(f"not_integer_{i}"))
        checks.append(F.count_if(value.isNotNull() & ~value.rlike(_NUMBER)).alias(f"not_number_{i}"))
    counts = text.agg(*checks).first()
    fields = []
    for i, c in enumerate(text.columns):
        if counts[f"present_{i}"] and counts[f"not_integer_{i}"] == 0:
            dtype = T.LongType()
        elif counts[f"present_{i}"] and counts[f"not_number_{i}"] == 0:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files written with the conventions above, typed by ``schema``.

    Every field is read as text first, fields equal to one of ``missing``
    are nulled, then values are cast, so a stray ``NA`` never turns a numeric
    column into text. Without ``schema`` the column names come from the
    header and the types from ``infer_types`` (one extra pass over the data).
    ``multiLine`` keeps quoted line breaks inside their record; such files are
    read whole by one task each, so write many moderate files, not one huge one.
    """
    if schema is None:
        raw = spark.read.options(**READ_OPTIONS).csv(path)
        nulled = raw.select(*[null_tokens(F.col(c), missing).alias(c) for c in raw.columns])
        schema = infer_types(nulled)
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])
    raw = spark.read.options(**READ_OPTIONS).schema(as_text).csv(path)
    return raw.select(
        *[typed_field(null_tokens(F.col(f.name), missing), f.dataType, f.name).alias(f.name) for f in schema]
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header line and no index column.

    Fields are quoted with doubled quotes inside, and white space is never
    trimmed, so reading the output back gives the same values. ``path`` must not
    exist yet; ``kirana.sources.outputs`` replaces an earlier output by name.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    return path
