"""Erased contact data stays erased, and tidied tables keep their rows."""

from __future__ import annotations

import tempfile

from compare import assert_same
from pyspark.sql import functions as F

from tillbook.plans import maintenance, privacy, refresh
from tillbook.plans import reference_sql as ref
from tillbook.session import warehouse_root
from tillbook.sources.tables import input_files, publish, read_published


def _stored_texts(spark, root: str) -> set:
    """Every text in any data file below ``root``, of whatever table and version."""
    found = set()
    for r in input_files(spark, root).where("path like '%.parquet'").collect():
        df = spark.read.parquet(r.path)
        texts = [c for c, t in df.dtypes if t == "string"]
        found |= {v for row in df.select(*texts).distinct().collect() for v in row if v is not None}
    return found


def test_erased_accounts(spark, sf0001, odd):
    for base in (odd, sf0001):
        for _ in range(2):  # a later refresh brings nothing back
            assert_same(privacy.erase_deleted_accounts(spark, base), base, ref.ERASE_DELETED_ACCOUNTS_SQL)


def test_no_stored_file_holds_an_erased_value(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillbook-warehouse-")
    refresh.run_daily_refresh(spark, sf0001, root)
    history = refresh.read_layer_table(spark, root, "bronze.account")
    gone = privacy.deleted_accounts(history)
    contact = F.explode(F.array("Phone", "BillingStreet", "ShippingStreet", F.upper(F.trim("Name"))))
    erased = history.join(gone, F.col("Id") == F.col("account"), "left_semi").select(contact.alias("v"))
    kept = history.join(gone, F.col("Id") == F.col("account"), "left_anti").select(contact.alias("v"))
    # Deals are often named after customers; they are no contact data and stay.
    deals = refresh.read_layer_table(spark, root, "bronze.opportunity").select(F.upper(F.trim("Name")).alias("v"))
    values = {r.v for r in erased.where("v is not null").join(kept.union(deals), "v", "left_anti").distinct().collect()}
    assert values & _stored_texts(spark, root)
    assert privacy.erase_stored_contact_data(spark, root) == []
    assert not values & _stored_texts(spark, root)
    refresh.run_daily_refresh(spark, sf0001, root)
    assert values and not values & _stored_texts(spark, root)


def test_tidied_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillbook-warehouse-")
    counts = [refresh.run_daily_refresh(spark, sf0001, root).collect() for _ in range(2)][1]
    before = {t: refresh.read_layer_table(spark, root, t).drop("silver_ingestion_time").toPandas() for t in refresh.TABLES}
    first = maintenance.tidy_tables(spark, root).collect()
    assert [(r.table_name, r.row_count) for r in first] == [tuple(r) for r in counts]
    for r in first:
        assert r.files_after <= r.files_before and r.bytes_after <= r.bytes_before and r.files_after == 1
        now = refresh.read_layer_table(spark, root, r.table_name).drop("silver_ingestion_time").toPandas()
        assert sorted(map(str, now.itertuples(index=False))) == sorted(map(str, before[r.table_name].itertuples(index=False)))
    again = maintenance.tidy_tables(spark, root).collect()
    assert [(r.row_count, r.files_before, r.files_after) for r in again] == [(r.row_count, r.files_after, r.files_after) for r in first]
    assert refresh.run_daily_refresh(spark, sf0001, root).collect() == counts


def test_small_files_are_merged_without_a_shuffle(spark, tmp_path, monkeypatch):
    path, plans = f"{tmp_path}/numbers", []
    publish(spark.range(100).repartition(5), path)

    def noted(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish(df, *args, **kwargs)

    monkeypatch.setattr(maintenance, "publish", noted)
    maintenance.tidy_table(spark, path)
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert maintenance.data_files(spark, path).count() == 1 and read_published(spark, path).count() == 100
