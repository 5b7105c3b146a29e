"""Change capture gives the same tables however the changes are batched."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillbook.operators.asof import as_of_lookup
from tillbook.operators.changes import close_missing_from_snapshots, history_from_versions, sync_extract

SCHEMA = "k string, seq int, ext int, v string"
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", " "]), st.integers(0, 5), st.integers(1, 4),
                          st.sampled_from(["x", "y", None])), min_size=1, max_size=25)


def _table(df):
    return sorted(tuple(r) for r in df.collect())


def _order():
    return [F.col("seq"), F.col("ext")]


@settings(max_examples=8, deadline=None)
@given(changes=rows, cut=st.integers(0, 25))
def test_upserts_one_by_one_equal_all_at_once(spark, changes, cut):
    first, second = changes[:cut], changes[cut:]
    together = sync_extract(None, spark.createDataFrame(changes, SCHEMA), ["k"], _order(), full=False)
    current = None
    for batch in (first, second):
        if batch:
            current = sync_extract(current, spark.createDataFrame(batch, SCHEMA), ["k"], _order(), full=False)
    assert _table(current) == _table(together)
    replayed = sync_extract(current, spark.createDataFrame(second or first, SCHEMA), ["k"], _order(), full=False)
    assert _table(replayed) == _table(together)


@settings(max_examples=8, deadline=None)
@given(changes=rows)
def test_history_intervals_never_overlap_and_ignore_arrival_order(spark, changes):
    df = spark.createDataFrame(changes, SCHEMA)
    hist = history_from_versions(df, ["k"], "seq", compare=["k", "v"], collapse_order=[F.col("ext")])
    got = _table(hist)
    again = _table(history_from_versions(df.orderBy(F.rand(3)), ["k"], "seq", compare=["k", "v"],
                                         collapse_order=[F.col("ext")]))
    assert got == again
    by_key: dict = {}
    for k, seq, ext, v, start, end in got:
        by_key.setdefault(k, []).append((start, end))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) == 1
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < e1


def test_a_key_with_very_many_versions_has_one_open_row(spark):
    versions = spark.range(600_000).selectExpr(
        "1 as k", "id as seq", "cast(id div 2 as string) as v", "repeat('x', cast(id % 9 as int)) as note")
    history = history_from_versions(versions, ["k"], "seq", compare=["v"])
    rows, still_open, wrong = history.selectExpr(
        "count(*)", "count_if(__END_AT is null)", "count_if(__END_AT <> seq + 2 or seq % 2 = 1)").first()
    assert (rows, still_open, wrong) == (300_000, 1, 0)


def test_deleted_keys_close_at_the_first_snapshot_without_them(spark):
    hour = 3600
    # Two snapshots share a time, and days pass without any.
    times = {1: 10 * hour, 2: 20 * hour, 3: 20 * hour, 4: 30 * hour, 5: 200 * hour, 6: 201 * hour}
    starts = [0, 10 * hour, 15 * hour, 20 * hour, 29 * hour, 100 * hour, 200 * hour, 201 * hour, 300 * hour]
    held = {f"{i}-{bits}": {n for n in times if bits >> (n - 1) & 1} for i in range(len(starts)) for bits in range(64)}
    expected = {}
    for key, numbers in held.items():
        start = starts[int(key.split("-")[0])]
        expected[key] = min((t for n, t in times.items() if t > start and n not in numbers), default=None)
    history = spark.createDataFrame([(k, starts[int(k.split("-")[0])]) for k in held], "k string, s long").selectExpr(
        "k", "timestamp_seconds(s) as __START_AT", "cast(null as timestamp) as __END_AT")
    snapshots = spark.createDataFrame(list(times.items()), "n int, t long").selectExpr("n", "timestamp_seconds(t) as t")
    delivered = spark.createDataFrame([(k, n) for k, numbers in held.items() for n in numbers], "k string, n int")
    closed = close_missing_from_snapshots(history, delivered, snapshots, "k", "n", "t")
    assert dict(closed.selectExpr("k", "unix_timestamp(__END_AT)").collect()) == expected


def test_lookup_as_of_a_time_matches_a_search_of_all_versions(spark):
    # One key has a version every 11 days, with the last one open; another starts late and ends.
    day = 86_400
    versions = [("hot", i * 11 * day, (i + 1) * 11 * day if i < 99 else None, f"v{i}") for i in range(100)]
    versions += [("ended", 400 * day, 500 * day, "only"), ("early", -900 * day, None, "always"), ("empty", 7, 7, "never")]
    keys = ["hot", "ended", "early", "empty", "unknown", None]
    times = sorted({t + shift for _, s, e, _ in versions[:101] for t in (s, e) if t is not None for shift in (-1, 0, 1)})
    facts = [(i, keys[i % 6], t) for i, t in enumerate(t for t in times for _ in keys)] + [(-1, "hot", None)]
    expected = {i: next((v for k, s, e, v in versions if k == key and t is not None and s <= t and (e is None or t < e)),
                        None) for i, key, t in facts}
    seconds = "timestamp_seconds({0}) as {0}"
    found = as_of_lookup(
        spark.createDataFrame(facts, "i int, k string, t long").selectExpr("i", "k", seconds.format("t")),
        spark.createDataFrame(versions, "k string, s long, e long, v string").selectExpr(
            "k", seconds.format("s"), seconds.format("e"), "v"), "k", "t", "k", "s", "e", ["v"], "of").select("i", "of__v")
    rows = found.collect()
    assert len(rows) == len(facts) and dict(rows) == expected


def test_extracts_applied_one_by_one_equal_the_net_rule(spark, sf0001):
    import os

    from tillbook.operators import bronze

    extracts = spark.read.parquet(os.path.join(sf0001, "opportunity_extracts.parquet"))
    ids = [r[0] for r in extracts.select("extract_id").distinct().orderBy("extract_id").collect()]
    current = None
    for i in ids:
        current = bronze.apply_opportunity_extract(current, extracts.filter(F.col("extract_id") == i))
        current = current.checkpoint()
    one_by_one = _table(current.select(*bronze.OPPORTUNITY_COLUMNS))
    assert one_by_one == _table(bronze.sync_opportunities(extracts))
    replay = bronze.apply_opportunity_extract(current, extracts.filter(F.col("extract_id") == ids[-1]))
    assert _table(replay.select(*bronze.OPPORTUNITY_COLUMNS)) == one_by_one


def test_stock_pulls_in_batches_equal_all_at_once(spark, sf0001):
    import os

    from tillbook.operators import bronze

    pulls = spark.read.parquet(os.path.join(sf0001, "stock_changes.parquet"))
    current = None
    for lo, hi in ((0, 100), (100, 400), (400, 10_000)):
        batch = pulls.filter((F.col("extract_id") > lo) & (F.col("extract_id") <= hi))
        current = bronze.upsert_inventory(current, batch).checkpoint()
    assert _table(current.select(*bronze.INVENTORY_COLUMNS)) == _table(bronze.inventory_latest(pulls))
