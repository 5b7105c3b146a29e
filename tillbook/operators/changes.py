"""Change capture on plain DataFrames: latest state, history and change feeds.

Source systems deliver rows that changed (by a cursor column) or whole
snapshots. Without a transactional table format these operators rebuild the
keyed tables declaratively:

* ``latest_per_key`` keeps the newest row per key (SCD type 1). It is a
  ``groupBy(key).agg(max_by(row, ordering))``: rows are combined inside each
  task before the shuffle, so a key that holds a large share of all rows is
  reduced map-side instead of landing in one task.
* ``sync_extract`` applies one full or incremental extract to a current table.
* ``history_from_versions`` builds SCD type 2 intervals ``[__START_AT, __END_AT)``
  from every delivered version, so a late older version simply takes its place.
* ``change_feed`` diffs two snapshots into insert / delete / update images.
* ``rows_since`` is the cursor pull: rows at or after the last stored value.

Ties are always broken explicitly so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_AT = "__START_AT"
END_AT = "__END_AT"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], **also: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` is compared left to right with NULL lowest. The row's own columns,
    in order, are appended as the last tie-breakers (again NULL lowest), so exact
    copies collapse and the choice among differing rows that tie on ``order`` is
    deterministic and easy to state: the greatest row wins. ``also`` names columns
    that are aggregates over all rows of the key instead.
    """
    columns = [c for c in df.columns if c not in also]
    row = F.struct(*_cols(columns))
    ordering = F.struct(*order, *_cols(columns))
    picked = df.groupBy(*keys).agg(
        F.max_by(row, ordering).alias("_row"), *[c.alias(name) for name, c in also.items()])
    return picked.select(*[F.col("_row")[c].alias(c) for c in columns], *also)


def last_full_extract_filter(extracts: DataFrame, extract_col: str = "extract_id",
                             mode_col: str = "extract_mode", full_value: str = "full") -> Column:
    """Predicate keeping rows from the greatest full extract onwards.

    The greatest full extract id is a scalar subquery, so it is computed once by
    its own small aggregate job and inlined as a literal filter.
    """
    last_full = (extracts.filter(F.col(mode_col) == full_value)
                 .agg(F.max(extract_col).alias("m")).scalar())
    return F.col(extract_col) >= F.coalesce(last_full, F.lit(-(2 ** 62)))


def sync_extract(current: DataFrame | None, extract: DataFrame, keys: Sequence[str],
                 order: Sequence[Column], full: bool) -> DataFrame:
    """Apply one extract: a full one replaces the table, an incremental one upserts.

    ``order`` ranks versions (e.g. last-modified time, then extract id); an older
    version arriving late never replaces a newer one, and replaying an applied
    extract changes nothing.
    """
    if full or current is None:
        base = extract
    else:
        base = current.unionByName(extract.select(*current.columns))
    return latest_per_key(base, keys, order)


def with_neighbours(df: DataFrame, keys: Sequence[str], order: str, prev_cols: Sequence[str] = (),
                    next_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``_prev_<c>`` / ``_next_<c>``: the value of ``c`` on the previous /
    next row of the same key by ``order`` (unique within a key), NULL at the
    ends.

    Rows are range-partitioned on (keys, order), so a key with very many rows
    is cut into ordered pieces. Each piece is windowed on its own. Only the first
    and last key of a piece can go on in another one: their first and last rows take
    their neighbours from the adjacent pieces. That table has at most two rows per
    piece, however many keys there are, so it is broadcast. The pieces are stored before
    use: range borders come from a sample, and all uses must see the same ones.
    """
    cut = df.repartitionByRange(*[F.col(k) for k in keys], F.col(order)).withColumn(
        "_piece", F.spark_partition_id()).checkpoint()
    by_key = Window.partitionBy("_piece", *keys).orderBy(F.col(order))
    local = cut.select("*", *[F.lag(c).over(by_key).alias(f"_prev_{c}") for c in prev_cols],
                       *[F.lead(c).over(by_key).alias(f"_next_{c}") for c in next_cols])
    carried = sorted(set(prev_cols) | set(next_cols))
    edge = F.struct(F.col(order).alias("_o"), *[F.col(c).alias(c) for c in carried])
    key = F.struct(*_cols(keys))
    outer = cut.groupBy("_piece").agg(F.min(key).alias("_low"), F.max(key).alias("_high")).select(
        F.col("_piece").alias("_p"), F.explode(F.array_distinct(F.array("_low", "_high"))).alias("_outer"))
    at_border = cut.join(F.broadcast(outer), (F.col("_piece") == F.col("_p")) & key.eqNullSafe(F.col("_outer")), "left_semi")
    ends = at_border.groupBy("_piece", *keys).agg(F.min_by(edge, F.col(order)).alias("_first"),
                                                  F.max_by(edge, F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_piece")
    ends = ends.select(F.col("_piece").alias("_p"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                       F.col("_first._o").alias("_first_o"), F.col("_last._o").alias("_last_o"),
                       F.lag("_last").over(across).alias("_before"),
                       F.lead("_first").over(across).alias("_after"))
    same = F.col("_piece") == F.col("_p")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = local.join(F.broadcast(ends), same, "left")
    first, last = F.col(order) == F.col("_first_o"), F.col(order) == F.col("_last_o")
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_before")[c]).otherwise(F.col(f"_prev_{c}")).alias(f"_prev_{c}")
          for c in prev_cols],
        *[F.when(last, F.col("_after")[c]).otherwise(F.col(f"_next_{c}")).alias(f"_next_{c}")
          for c in next_cols])


def history_from_versions(versions: DataFrame, keys: Sequence[str], sequence: str,
                          compare: Sequence[str] | None = None,
                          collapse_order: Sequence[Column] = ()) -> DataFrame:
    """SCD type 2 history from every delivered version of each key.

    A version is one (keys, sequence) value; copies of it collapse to the one
    with the greatest ``collapse_order``. When ``compare`` is given, a version
    whose ``compare`` columns equal the previous version's (NULL equal to NULL)
    adds no row. ``__START_AT`` is the version's sequence value, ``__END_AT`` the
    next kept version's, NULL for the last. Neighbouring versions come from
    ``with_neighbours``, so a key with very many versions is still split over
    many tasks.
    """
    cols = versions.columns
    kept = latest_per_key(versions, [*keys, sequence], collapse_order)
    if compare:
        imaged = kept.withColumn("_image", F.struct(*_cols(compare)))
        marked = with_neighbours(imaged, keys, sequence, prev_cols=["_image"])
        kept = (marked.filter(F.col("_prev__image").isNull() | ~F.col("_prev__image").eqNullSafe(F.col("_image")))
                .select(*cols))
    ended = with_neighbours(kept, keys, sequence, next_cols=[sequence])
    return ended.select(*_cols(cols), F.col(sequence).alias(START_AT),
                        F.col(f"_next_{sequence}").alias(END_AT))


def close_missing_from_snapshots(history: DataFrame, snapshot_rows: DataFrame,
                                 snapshots: DataFrame, key: str, snapshot_id: str,
                                 snapshot_time: str) -> DataFrame:
    """Close the open version of keys that a later full snapshot no longer holds.

    ``snapshots`` lists the full snapshots (id, time), one row per extraction
    run, so it grows with the schedule and not with the data. ``snapshot_rows``
    holds (key, snapshot id) of the rows each snapshot delivered. The open
    version ends at the time of the first full snapshot after its start that
    lacks the key (a hard delete).

    Snapshots are numbered by time. A key that is in the first snapshot after
    its start and in the next ones without a gap has consecutive numbers, so
    their count gives the first number that is missing.
    """
    by_time = Window.orderBy("_stime", "_sid")
    shots = (snapshots.select(F.col(snapshot_id).alias("_sid"), F.col(snapshot_time).alias("_stime"))
             .where("_stime is not null").distinct()
             .select("_sid", "_stime", F.row_number().over(by_time).alias("_n"),
                     F.lag("_stime").over(by_time).alias("_from")))
    # The first snapshot after a start is looked up by day: each one covers the days since the one before.
    covered = shots.where("_from is not null").select("_from", "_stime", "_n", F.explode(
        F.sequence(F.to_date("_from"), F.to_date("_stime"))).alias("_day"))
    started = history.filter(F.col(END_AT).isNull()).select(
        F.col(key).alias("_key"), F.col(START_AT).alias("_start"), F.to_date(START_AT).alias("_on"))
    earliest = shots.agg(F.min("_stime")).scalar()
    open_rows = started.join(
        covered, (F.col("_on") == F.col("_day")) & (F.col("_from") <= F.col("_start"))
        & (F.col("_start") < F.col("_stime")), "left").select(
        "_key", "_start", F.when(F.col("_start") < earliest, 1).otherwise(F.col("_n")).alias("_next")).where(
        "_next is not null")

    present = (snapshot_rows.select(F.col(key).alias("_held"), F.col(snapshot_id).alias("_sid")).distinct()
               .join(shots.select("_sid", "_n"), "_sid").select("_held", "_n"))
    in_order = Window.partitionBy("_key", "_start").orderBy("_n")
    gaps = (open_rows.join(present, (F.col("_key") == F.col("_held")) & (F.col("_n") >= F.col("_next")), "left")
            .select("_key", "_start", "_next", (F.col("_n") == F.col("_next") + F.row_number().over(in_order) - 1)
                    .alias("_follows"))
            .groupBy("_key", "_start", "_next").agg(F.count_if("_follows").alias("_held_on"))
            .select("_key", "_start", (F.col("_next") + F.col("_held_on")).alias("_n")))
    closing = gaps.join(shots.select("_n", F.col("_stime").alias("_closed_at")), "_n").drop("_n")
    joined = history.join(closing, (history[key] == closing["_key"])
                          & (history[START_AT] == closing["_start"])
                          & history[END_AT].isNull(), "left")
    return joined.select(*[F.coalesce(F.col(END_AT), F.col("_closed_at")).alias(END_AT)
                           if c == END_AT else history[c] for c in history.columns])


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], version) -> DataFrame:
    """Row-level changes from ``before`` to ``after``, both keyed by ``keys``.

    Keys only in ``after`` give an 'insert' with the new image, keys only in
    ``before`` a 'delete' with the old image, and keys whose other columns differ
    (NULL equal to NULL) an 'update_preimage' and an 'update_postimage'. One full
    outer join on the keys; applying the feed to ``before`` gives ``after``.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    cond = None
    for k in keys:
        c = F.col(f"b_{k}") == F.col(f"a_{k}")
        cond = c if cond is None else cond & c
    both = b.join(a, cond, "full_outer")
    b_img = F.struct(*[F.col(f"b_{c}").alias(c) for c in cols])
    a_img = F.struct(*[F.col(f"a_{c}").alias(c) for c in cols])
    same = b_img.eqNullSafe(a_img)

    def tagged(img: Column, kind: str) -> Column:
        return F.struct(img.alias("img"), F.lit(kind).alias("change_type"))

    images = (F.when(F.col("_in_a").isNull(), F.array(tagged(b_img, "delete")))
              .when(F.col("_in_b").isNull(), F.array(tagged(a_img, "insert")))
              .when(~same, F.array(tagged(b_img, "update_preimage"),
                                   tagged(a_img, "update_postimage"))))
    return (both.select(F.explode(images).alias("c"))
            .select(*[F.col("c.img")[c].alias(c) for c in cols], F.col("c.change_type"),
                    F.lit(version).cast("long").alias("change_version")))


def rows_since(df: DataFrame, cursor: str, last_value) -> DataFrame:
    """Rows whose cursor is at or after the last stored value.

    ``>=`` rather than ``>``: rows committed later with the same cursor value are
    pulled again instead of lost, and the keyed upsert absorbs the repeats. The
    filter is on the bare column, so it reaches the scan (or a JDBC source) as a
    pushed-down predicate.
    """
    if last_value is None:
        return df
    return df.filter(F.col(cursor) >= F.lit(last_value))
