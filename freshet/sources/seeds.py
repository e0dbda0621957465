"""Loading headered CSV seed files into typed raw tables.

Seed files land as text; each physical line becomes a row
``(file_name, line_no, line)`` (``lines_from_files`` builds that from files
on disk).  Parsing runs entirely in Spark expressions:

* line 1 of a file is the header and blank lines are skipped; one trailing
  carriage return is dropped;
* fields are comma-separated; a field in double quotes may hold commas, and
  a doubled quote inside it stands for one quote;
* an empty field, or exactly ``NULL``, is null; nothing is trimmed;
* a line is bad when its field count differs from the declared columns
  (``field_count``) or a non-null value does not parse as its declared type
  (``bad_value``).  Bad lines go to a quarantine with file and line number;
  every other line loads as one typed row, repeats included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One field, preceded by the comma that opens it (a comma is added before
# the first field): either a double-quoted run with doubled quotes inside,
# or any text without a comma.
# A quoted run that never closes ends at its last doubled quote instead, which
# leaves stray text and so marks the line as malformed.  Possessive
# quantifiers keep fields of any length off the regex engine's stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+(?=""))*+"|[^,]*)'
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
NULL_TEXT = "NULL"


@dataclass(frozen=True)
class SeedKind:
    """A seed file family: its file-name marker and declared columns."""

    marker: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


CUSTOMERS = SeedKind("/customers_", (
    ("customer_id", "string"), ("customer_name", "string"), ("email", "string"), ("phone", "string"),
    ("country", "string"), ("signup_date", "date"), ("updated_at", "timestamp"),
))
SALES_DETAIL = SeedKind("/sales_detail_", (
    ("sale_id", "string"), ("customer_id", "string"), ("sale_date", "date"), ("product_id", "string"),
    ("quantity", "int"), ("unit_price", "decimal(10,2)"), ("total_amount", "decimal(10,2)"),
    ("created_at", "timestamp"), ("updated_at", "timestamp"),
))
PRODUCTS = SeedKind("/products_", (
    ("product_id", "string"), ("product_name", "string"), ("category", "string"), ("price", "decimal(10,2)"),
    ("stock_quantity", "int"), ("is_active", "boolean"), ("last_updated", "timestamp"),
))
EVENTS = SeedKind("/events_", (
    ("event_id", "string"), ("user_id", "string"), ("event_name", "string"), ("event_timestamp", "timestamp"),
    ("product_id", "string"), ("amount", "decimal(10,2)"), ("event_date", "date"),
))
KINDS = (CUSTOMERS, SALES_DETAIL, PRODUCTS, EVENTS)


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` rows from CSV files under ``path``.

    Each file is read whole by one task, which suits seed files (small by
    nature); line numbers start at 1.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), "value")
    return files.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line")) \
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    if kind == "date":
        return F.when(value.rlike(DATE_PATTERN), F.try_to_date(value, "yyyy-MM-dd"))
    if kind == "timestamp":
        return F.when(value.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")))
    if kind == "int":
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("int"))
    if kind == "boolean":
        lowered = F.lower(value)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    if kind.startswith("decimal"):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(kind))
    raise ValueError(f"unsupported seed type {kind}")


def _fields(lines: DataFrame) -> DataFrame:
    """Data lines with their text, raw fields and unquoted values (``_text``, ``_raw``, ``_v``)."""
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(F.col("line"))
    body = lines.withColumn("_text", text).where((F.col("line_no") != 1) & (F.col("_text") != ""))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_PATTERN), 1)
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    unquoted = F.transform(raw, lambda f: F.when(
        quoted(f), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))
    values = F.transform(unquoted, lambda v: F.when((v == "") | (v == NULL_TEXT), F.lit(None)).otherwise(v))
    return body.withColumn("_raw", raw).withColumn("_v", values)


def _judged(kind: SeedKind) -> tuple[list[Column], Column]:
    """The typed columns of a line of ``kind``, and why it is bad (null for good lines)."""
    n = len(kind.columns)
    typed, broken = [], F.lit(False)
    for i, (name, kind_name) in enumerate(kind.columns):
        v = F.try_element_at(F.col("_v"), F.lit(i + 1))
        t = _typed(v, kind_name)
        typed.append(t.alias(name))
        broken = broken | (v.isNotNull() & t.isNull())
    # A quoted field followed by stray text does not rebuild the line: reject it.
    malformed = F.array_join(F.col("_raw"), ",") != F.col("_text")
    reason = (
        F.when(F.size("_raw") != n, F.lit("field_count"))
        .when(malformed | broken, F.lit("bad_value"))
    )
    return typed, reason


def parse_seed(lines: DataFrame, kind: SeedKind) -> DataFrame:
    """Every data line of ``kind``'s files with its typed columns and a verdict.

    Columns: ``file_name, line_no, line``, the declared columns, and
    ``reason`` (null for good lines, else 'field_count' or 'bad_value').
    """
    typed, reason = _judged(kind)
    parsed = _fields(lines.where(F.col("file_name").contains(kind.marker)))
    return parsed.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def rejected(lines: DataFrame) -> DataFrame:
    """The bad lines of all seed kinds with their reasons, from one pass over ``lines``."""
    reason = F.coalesce(*[F.when(F.col("file_name").contains(k.marker), _judged(k)[1]) for k in KINDS])
    return _fields(lines).select("file_name", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def load_seed(lines: DataFrame, kind: SeedKind) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, quarantined bad lines) of one seed kind."""
    parsed = parse_seed(lines, kind)
    good = parsed.where(F.col("reason").isNull()).select(*kind.names)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad
