"""Landed-file ingestion and the daily job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import assert_same, duck
from pyspark.sql import functions as F

from tillbook.plans import reference_sql as ref

from tillbook.plans import refresh

INGEST_SQL = """
WITH parsed AS (
  SELECT file_name, line_number, line,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                          THEN NULLIF(replace(f[2:-2], '""', '"'), '')
                          ELSE NULLIF(f, '') END) AS fields
  FROM landing_lines),
 headers AS (SELECT file_name, fields AS header FROM parsed WHERE line_number = 1),
 data AS (SELECT * FROM parsed WHERE line_number > 1 AND length(line) > 0)
SELECT {cols},
       CASE WHEN len(fields) <> len(header) THEN line END AS _rescued_data, d.file_name AS source_file
FROM data d JOIN headers h USING (file_name)
"""
COLUMNS = ("transaction_id", "opportunity_name", "product_id", "store_id", "quantity", "selling_price",
           "discount_amount", "transaction_timestamp", "payment_mode", "sales_channel", "loyalty_id")


def test_ingest_matches_reference(spark, sf001):
    cols = ", ".join(f"CASE WHEN list_position(header, '{c}') > 0 "
                     f"THEN fields[list_position(header, '{c}')] END AS {c}" for c in COLUMNS)
    assert_same(refresh.ingest_transaction_files(spark, sf001), sf001, INGEST_SQL.format(cols=cols),
                drop=("ingestion_timestamp",))


def test_daily_refresh_is_repeatable(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillbook-warehouse-")
    at = dt.datetime(2027, 1, 10)
    first = {r["table_name"]: r["row_count"] for r in refresh.run_daily_refresh(spark, sf0001, root, at).collect()}
    assert len(first) == 15
    assert first == dict(duck(sf0001).execute(ref.DAILY_REFRESH_SQL).fetchall())
    fact_1 = refresh.read_layer_table(spark, root, "gold.fact_sales")
    second = {r["table_name"]: r["row_count"] for r in refresh.run_daily_refresh(spark, sf0001, root, at).collect()}
    assert first == second
    fact_2 = refresh.read_layer_table(spark, root, "gold.fact_sales")
    assert fact_1.exceptAll(fact_2).count() == 0 and fact_2.exceptAll(fact_1).count() == 0


def test_failed_write_leaves_the_previous_version_current(spark):
    import pytest
    from pyspark.sql import functions as F

    from tillbook.sources.tables import publish, read_published

    root = tempfile.mkdtemp(prefix="tillbook-table-")
    publish(spark.range(3), root)
    failing = spark.range(3).select(F.assert_true(F.col("id") < 1).alias("id"))
    with pytest.raises(Exception):
        publish(failing, root)
    assert sorted(r["id"] for r in read_published(spark, root).collect()) == [0, 1, 2]


def test_amounts_are_cut_at_the_decimal_point(spark):
    from pyspark.sql import functions as F

    from tillbook.functions.numbers import to_int_truncated

    texts = {"12.99999999999999999999": 12, "12\n": None, "-1.9": -1, ".5": 0, "-.5": 0, " 7 ": 7, "+3.": 3,
             "2147483648": None, "1e5": None, ".": None, "": None}
    got = spark.createDataFrame([(x,) for x in texts], "t string").select("t", to_int_truncated(F.col("t"))).collect()
    assert dict(map(tuple, got)) == texts
