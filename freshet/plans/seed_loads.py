"""Raw tables loaded from landed CSV seed files, and the product catalog merge.

Each load parses every landed line of its file family with a declared
schema, writes the good rows as a raw table (replacing the previous load)
and sets bad lines aside in a quarantine with the reason.  The product
catalog then merges the loaded product rows on ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.select import latest_per_key
from freshet.operators.strategies import full_refresh, merge
from freshet.plans.common import prepare
from freshet.sources import seeds
from freshet.sources import table as tbl
from freshet.sources.inputs import PRODUCT_COLUMNS, load
from freshet.sources.table import Target

# Product rows sharing an id are ranked by update time, then name, then price.
PRODUCT_ORDER = ["last_updated", "product_name", "price"]


def load_raw(spark: SparkSession, lines: DataFrame, kind: seeds.SeedKind, t: Target) -> DataFrame:
    """Write ``kind``'s good rows as the raw table ``t``; returns its bad lines."""
    good, bad = seeds.load_seed(lines, kind)
    full_refresh(spark, good, t)
    return bad


def _load(spark: SparkSession, folder: str, kind: seeds.SeedKind, name: str) -> DataFrame:
    t = prepare(spark, name)
    load_raw(spark, load(spark, folder, "seed_lines"), kind, t)
    return tbl.read(spark, t)


def seed_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw customers from landed customer seed files."""
    return _load(spark, folder, seeds.CUSTOMERS, "seed_load_customers")


def seed_load_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw sale lines from landed sales_detail seed files."""
    return _load(spark, folder, seeds.SALES_DETAIL, "seed_load_sales")


def seed_load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw products from landed product seed files."""
    return _load(spark, folder, seeds.PRODUCTS, "seed_load_products")


def seed_load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw events from landed event seed files."""
    return _load(spark, folder, seeds.EVENTS, "seed_load_events")


def seed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed seed line the four loads rejected, with the reason."""
    t = prepare(spark, "seed_quarantine")
    full_refresh(spark, seeds.rejected(load(spark, folder, "seed_lines")), t)
    return tbl.read(spark, t)


def product_catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The product catalog after merging product rows loaded from seed files.

    Ids match by exact text (padded ids are new products); among loaded rows
    sharing an id the latest ``last_updated`` wins.
    """
    t = prepare(spark, "product_catalog_merge", None, ("product_id",))
    full_refresh(spark, load(spark, folder, "products").select(*PRODUCT_COLUMNS), t)
    loaded, _ = seeds.load_seed(load(spark, folder, "seed_lines"), seeds.PRODUCTS)
    usable = loaded.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    merge(spark, latest_per_key(usable, ["product_id"], PRODUCT_ORDER), t, ["product_id"])
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# The same parsing stated in SQL over the raw lines (DuckDB).


def _duck_typed(v: str, kind: str) -> str:
    if kind == "string":
        return v
    if kind == "date":
        return f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({v} AS DATE) END"
    if kind == "timestamp":
        return (f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                f"THEN CAST(TRY_STRPTIME({v}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) END")
    if kind == "int":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?\\d+') THEN TRY_CAST({v} AS INTEGER) END"
    if kind == "boolean":
        return f"CASE lower({v}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
            f"THEN TRY_CAST({v} AS DECIMAL(10,2)) END")


def _parsed_sql(kind: seeds.SeedKind) -> str:
    n = len(kind.columns)
    typed = ", ".join(f"{_duck_typed(f'v[{i + 1}]', k)} AS {c}" for i, (c, k) in enumerate(kind.columns))
    broken = " OR ".join(
        f"(v[{i + 1}] IS NOT NULL AND ({_duck_typed(f'v[{i + 1}]', k)}) IS NULL)" for i, (_, k) in enumerate(kind.columns)
    )
    return f"""
WITH body AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM seed_lines WHERE contains(file_name, '{kind.marker}') AND line_no <> 1),
split AS (
  SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM body WHERE text <> ''),
vals AS (
  SELECT *, list_transform(
           list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END),
           lambda x: CASE WHEN x = '' OR x = 'NULL' THEN NULL ELSE x END) AS v
  FROM split),
parsed AS (
  SELECT file_name, line_no, line, {typed},
         CASE WHEN len(raw) <> {n} THEN 'field_count'
              WHEN array_to_string(raw, ',') <> text OR {broken} THEN 'bad_value' END AS reason
  FROM vals)
"""


def seed_load_sql(kind: seeds.SeedKind) -> str:
    return _parsed_sql(kind) + f"SELECT {', '.join(kind.names)} FROM parsed WHERE reason IS NULL"


SEED_CUSTOMERS_SQL = seed_load_sql(seeds.CUSTOMERS)
SEED_SALES_SQL = seed_load_sql(seeds.SALES_DETAIL)
SEED_PRODUCTS_SQL = seed_load_sql(seeds.PRODUCTS)
SEED_EVENTS_SQL = seed_load_sql(seeds.EVENTS)
SEED_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_parsed_sql(k)} SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL)"
    for k in seeds.KINDS
)
PRODUCT_CATALOG_SQL = f"""
WITH loaded AS (SELECT * FROM ({SEED_PRODUCTS_SQL}) WHERE product_id IS NOT NULL AND product_id <> ''),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST,
                                 product_name DESC NULLS LAST, price DESC NULLS LAST,
                                 category DESC NULLS LAST, stock_quantity DESC NULLS LAST,
                                 is_active DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM loaded)) WHERE rn = 1)
SELECT {', '.join(PRODUCT_COLUMNS)} FROM products WHERE product_id NOT IN (SELECT product_id FROM latest)
UNION ALL SELECT * FROM latest
"""
