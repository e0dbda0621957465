"""Seed CSV parsing, quarantine and the product catalog merge."""

import pytest

from freshet.plans import seed_loads as sl
from freshet.sources import seeds
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (sl.seed_load_customers, sl.SEED_CUSTOMERS_SQL),
    (sl.seed_load_sales, sl.SEED_SALES_SQL),
    (sl.seed_load_products, sl.SEED_PRODUCTS_SQL),
    (sl.seed_load_events, sl.SEED_EVENTS_SQL),
    (sl.seed_quarantine, sl.SEED_QUARANTINE_SQL),
    (sl.product_catalog_merge, sl.PRODUCT_CATALOG_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_every_line_loaded_or_quarantined(spark, small):
    lines = sl.load(spark, small, "seed_lines")
    for kind in seeds.KINDS:
        parsed = seeds.parse_seed(lines, kind)
        data = lines.where(lines.file_name.contains(kind.marker)).where("line_no <> 1 AND line NOT IN ('', '\\r')")
        assert parsed.count() == data.count()


def test_parsing_rules(spark):
    # Made-up landed lines covering quoting, nulls, padding and bad values.
    rows = [
        ("x/customers_1.csv", 1, "﻿customer_id,customer_name,email,phone,country,signup_date,updated_at"),
        ("x/customers_1.csv", 2, 'U1,"Doe, ""J""",NULL,,US,2026-01-02,2026-01-02 03:04:05\r'),
        ("x/customers_1.csv", 3, " U2 ,A,b,c,d,2026-01-02,yesterday"),
        ("x/customers_1.csv", 4, "U3,A,b,c"),
        ("x/customers_1.csv", 5, ""),
        ("x/customers_1.csv", 6, "U4,A,b,c,d,2026-02-30,2026-01-02 03:04:05"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good, bad = seeds.load_seed(lines, seeds.CUSTOMERS)
    g = good.collect()
    assert len(g) == 1 and g[0]["customer_name"] == 'Doe, "J"' and g[0]["email"] is None and g[0]["phone"] is None
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "bad_value", 4: "field_count", 6: "bad_value"}


def test_lines_from_files_numbers_lines(spark, tmp_path):
    # Made-up seed files: a header with a byte-order mark, a quoted field, a blank line.
    folder = tmp_path / "landing" / "2026-03-09"
    folder.mkdir(parents=True)
    (folder / "customers_000_0.csv").write_text(
        "﻿customer_id,customer_name,email,phone,country,signup_date,updated_at\n"
        'U1,"A, B",a@x,555-1,US,2026-01-02,2026-01-02 03:04:05\n'
        "\n"
        "U2,C,c@x,555-2,UK,2026-01-03,2026-01-03 00:00:00\n",
        encoding="utf-8",
    )
    lines = seeds.lines_from_files(spark, str(tmp_path / "landing" / "*" / "*.csv"))
    numbered = {r["line_no"]: r["line"] for r in lines.collect()}
    assert numbered[2].startswith("U1,") and numbered[3] == "" and numbered[4].startswith("U2,")
    good, bad = seeds.load_seed(lines, seeds.CUSTOMERS)
    assert sorted(r["customer_name"] for r in good.collect()) == ["A, B", "C"]
    assert bad.count() == 0
