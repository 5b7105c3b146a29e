"""Lasting tables: the dashboard, pulls from the product database, appended sale lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import duck, norm
from pyspark.sql import functions as F

from tillbook.operators import quality, silver
from tillbook.plans import catalog_pulls, dashboard, refresh
from tillbook.plans import reference_sql as ref
from tillbook.plans.reports import TILES
from tillbook.session import warehouse_root
from tillbook.sources import pulls
from tillbook.sources.tables import append, delete_superseded, directories, publish, read_published, stored_state


def _folder(source: str, **tables) -> str:
    """A folder with the tables of ``source``, some of them replaced."""
    base = tempfile.mkdtemp(prefix="tillbook-landed-")
    for name in os.listdir(source):
        if name[:-8] not in tables:
            os.symlink(f"{source}/{name}", f"{base}/{name}")
    for name, df in tables.items():
        df.toPandas().to_parquet(f"{base}/{name}.parquet")
    return base


def test_dashboard_equals_its_queries_over_the_stored_lines(spark, sf0001):
    got = {(r.tile, r.measure, r.label): r.value for r in dashboard.dashboard_refresh(spark, sf0001).collect()}
    root = warehouse_root(spark, sf0001)
    # A later session finds the tables and the tiles.
    again = spark.newSession()
    assert {tuple(r) for r in dashboard.stored_tiles(again, root).collect()} == {(*k, v) for k, v in got.items()}
    assert {tuple(r) for r in dashboard.tile_values(refresh.stored_star(again, root)).collect()} == {(*k, v) for k, v in got.items()}

    base = _folder(sf0001, pos_transactions=refresh.read_layer_table(spark, root, "bronze.transactions"))
    con, want = duck(base), {}
    for tile, (dimension, measures) in TILES.items():
        rows = con.execute(getattr(ref, f"{tile.upper()}_SQL"))
        columns = [d[0] for d in rows.description]
        for row in rows.fetchall():
            label = str(row[0])[:10 if tile == "revenue_trend" else None] if dimension and row[0] is not None else None
            want.update({(tile, m, label): row[columns.index(m)] for m in measures})
    assert {k: norm(v) for k, v in got.items()} == {k: norm(None if v is None else float(v)) for k, v in want.items()}


def test_rule_counts_are_stored_with_the_silver_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="tillbook-warehouse-")
    refresh.run_daily_refresh(spark, sf0001, root)
    tx = refresh.read_layer_table(spark, root, "bronze.transactions")
    want = quality.audit(silver.transactions_projection(tx), quality.transactions_rules(), "transactions")
    got = refresh.read_layer_table(spark, root, "audit.quality")
    assert got.count() == 23
    assert sorted(map(tuple, got.where("table_name = 'transactions'").collect())) == sorted(map(tuple, want.collect()))


def test_new_sale_lines_are_appended(spark, sf0001):
    path = tempfile.mkdtemp(prefix="tillbook-table-")
    sales = spark.read.parquet(f"{sf0001}/pos_transactions.parquet")
    lines = spark.read.parquet(f"{sf0001}/landing_lines.parquet")
    early = sales.where("source_file < 'x'").where(F.col("ingestion_timestamp") < "2026-06-01")
    known = early.select("source_file").distinct()
    later = sales.where(F.col("ingestion_timestamp") >= "2026-06-01").join(known, "source_file", "left_anti").select(sales.columns)
    landed = refresh.ingest_new_files(lines, sales)
    first = refresh.refresh_bronze_transactions(early, lines, path)
    assert first.count() == early.count() + landed.count()
    before = directories(spark, path)
    grown = refresh.refresh_bronze_transactions(early.union(later), lines, path)
    assert grown.count() == first.count() + later.count() > first.count()
    assert directories(spark, path)[:-1] == before and len(before) == 1
    refresh.refresh_bronze_transactions(early.union(later), lines, path)
    assert len(directories(spark, path)) == 2  # nothing new, nothing written
    # A row that changed at its source replaces the old one.
    changed = early.union(later).withColumn("transaction_id", F.concat("transaction_id", F.lit("x")))
    assert refresh.refresh_bronze_transactions(changed, lines, path).where("transaction_id like '%x'").count() > 0


def _pull_log(rows, name, cursor, keys, rejected):
    """The log by applying one pull after the other."""
    stored, reached, out = set(), None, []
    for pull in sorted({r.extract_id for r in rows}):
        new = [r for r in rows if r.extract_id == pull]
        stored |= {tuple(r[k] for k in keys) for r in new if r[keys[0]] is not None}
        older = sum(reached is not None and r[cursor] < reached for r in new)
        reached = max([r[cursor] for r in new] + ([reached] if reached else []))
        out.append((name, pull, len(new), older, sum(map(rejected, new)), len(stored), reached))
    return out


def _expected_log(spark, base):
    def blank(x):
        return x is None or not x.strip(" ")
    catalog = spark.read.parquet(f"{base}/catalog_changes.parquet").collect()
    stock = spark.read.parquet(f"{base}/stock_changes.parquet").collect()
    return (_pull_log(catalog, "product_catalog", "updated_at", ["product_id", "updated_at"], lambda r: bool(
        r.is_active and (blank(r.product_id) or blank(r.product_name) or r.launch_date is None)))
        + _pull_log(stock, "inventory", "last_stock_update", ["inventory_id"], lambda r: r.inventory_id is None or blank(r.product_id)))


def test_pulls_are_logged_as_if_applied_one_by_one(spark, sf0001, odd):
    for base in (sf0001, odd):
        want = sorted(_expected_log(spark, base))
        assert sorted(map(tuple, catalog_pulls.pull_product_database(spark, base).collect())) == want
        assert sorted(map(tuple, catalog_pulls.pull_product_database(spark, base).collect())) == want


def test_earlier_pulls_are_not_read_again(spark, sf0001):
    base, root = (tempfile.mkdtemp(prefix="tillbook-pulls-") for _ in range(2))
    rows = spark.read.parquet(f"{sf0001}/stock_changes.parquet")
    rows.where("extract_id <= 400").write.parquet(f"{base}/stock_changes.parquet")
    pulls.pull(spark, pulls.STOCK, base, root)
    # The same pulls again, with other contents, beside new ones: only the new ones count.
    (rows.withColumn("stock_quantity", F.when(F.col("extract_id") > 400, F.col("stock_quantity")).otherwise(-7))
     .withColumn("last_stock_update", F.when(F.col("extract_id") > 400, F.col("last_stock_update")).otherwise(F.lit(dt.datetime(2030, 1, 1))))
     .write.mode("append").parquet(f"{base}/stock_changes.parquet"))
    got = pulls.pull(spark, pulls.STOCK, base, root).drop("extract_id", "first_pull")
    want = refresh.bronze.inventory_latest(rows)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert stored_state(spark, f"{root}/inventory/log")["extract_id"] == rows.agg(F.max("extract_id")).first()[0]
    logged = pulls.pull_log(spark, pulls.STOCK, root)
    assert logged.count() == rows.select("extract_id").distinct().count()
    # Files that were rewritten are another source, which is read from its start.
    rows.where("extract_id <= 10").write.mode("overwrite").parquet(f"{base}/stock_changes.parquet")
    assert pulls.pull(spark, pulls.STOCK, base, root).agg(F.max("extract_id")).first()[0] <= 10


def test_only_superseded_directories_of_this_run_are_deleted(spark, monkeypatch):
    from tillbook.sources import tables
    root = tempfile.mkdtemp(prefix="tillbook-table-")
    old = publish(spark.range(3), root)
    monkeypatch.setattr(tables, "_WRITTEN", set())  # as if an earlier run had written it
    gone = publish(spark.range(4), root)
    publish(spark.range(5), root, state={"cursor": 5})
    append(spark.range(2).withColumn("more", F.lit("x")), root, state=stored_state(spark, root))
    assert delete_superseded(spark, root) == [old] and os.path.isdir(old) and not os.path.exists(gone)
    now = read_published(spark, root)
    assert now.count() == 7 and now.where("more = 'x'").count() == 2 and stored_state(spark, root) == {"cursor": 5}


def test_models_can_be_used_after_rules_were_counted(spark, sf0001):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    refresh.run_daily_refresh(spark, sf0001, tempfile.mkdtemp(prefix="tillbook-warehouse-"))
    rows = spark.createDataFrame([(Vectors.dense(float(i)), float(i > 3)) for i in range(8)], ["features", "label"])
    assert LogisticRegression().fit(rows).transform(rows).count() == len(LogisticRegression().fit(rows).transform(rows).collect())
