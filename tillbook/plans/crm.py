"""CRM reports: the deals as they are now, their way through the stages, and the sales booked on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import long_product
from tillbook.functions.text import normalise_name
from tillbook.operators.changes import with_neighbours
from tillbook.operators.gold import one_live_deal_per_name
from tillbook.operators.medians import exact_medians
from tillbook.plans.warehouse import Warehouse

MICROS_PER_DAY = 86_400_000_000


def live_deals(opportunities: DataFrame) -> DataFrame:
    return opportunities.filter(F.col("is_deleted") == F.lit(False))


def deal_funnel(opportunities: DataFrame) -> DataFrame:
    """Deal count, value and probability-weighted value per stage and size band."""
    amount, prob = F.col("amount"), F.col("probability")
    weighted = F.when(amount.isNotNull() & prob.isNotNull(),
                      amount.cast("double") * prob / F.lit(100.0))
    return live_deals(opportunities).groupBy("stage_name", "deal_size").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum(amount).cast("decimal(28,2)").alias("total_amount"),
        F.sum(weighted).alias("weighted_amount"))


def win_rate(opportunities: DataFrame) -> DataFrame:
    """Closed deals, won deals, win rate and won value per owner."""
    closed = live_deals(opportunities).filter(F.col("is_closed") == F.lit(True))
    won = F.col("is_won") == F.lit(True)
    return closed.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("closed_deals"),
        F.count_if(won).alias("won_deals"),
        (F.count_if(won) / F.count(F.lit(1))).cast("double").alias("win_rate"),
        F.sum(F.when(won, F.col("amount"))).cast("decimal(28,2)").alias("won_amount"))


def conversion_by_lead_source(opportunities: DataFrame) -> DataFrame:
    """Live deals per lead source: open, won and lost counts, win rate of the
    closed ones, and won and open value."""
    won = F.col("is_won") == F.lit(True)
    closed = F.col("is_closed") == F.lit(True)
    is_open = F.col("is_closed") == F.lit(False)
    lost = closed & (F.col("is_won") == F.lit(False))
    return live_deals(opportunities).groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(is_open).alias("open_deals"),
        F.count_if(closed & won).alias("won_deals"), F.count_if(lost).alias("lost_deals"),
        F.try_divide(F.count_if(closed & won).cast("double"),
                     F.nullif(F.count_if(closed), F.lit(0)).cast("double")).alias("win_rate"),
        F.sum(F.when(closed & won, F.col("amount"))).cast("decimal(28,2)").alias("won_amount"),
        F.sum(F.when(is_open, F.col("amount"))).cast("decimal(28,2)").alias("open_amount"))


def reconcile_deals(transactions: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Each won deal with the revenue booked under its name at the tills.

    A name's sales belong to its latest live deal, so other deals of that name have none. Sales
    are summed per name before they meet the deals, so a popular name is one row in the join.
    """
    day = F.to_date("transaction_timestamp")
    booked = (transactions.select("*", normalise_name(F.col("opportunity_name")).alias("deal_name_key"))
              .filter(F.col("deal_name_key").isNotNull()).groupBy("deal_name_key").agg(
                  F.count_distinct("transaction_id").alias("_sales"),
                  F.sum(long_product(F.col("selling_price"), F.col("quantity"))).alias("_revenue"),
                  F.min(day).alias("first_sale"), F.max(day).alias("last_sale")))
    owners = one_live_deal_per_name(opportunities).select("deal_name_key", F.col("id").alias("deal_id"))
    won = live_deals(opportunities).filter(F.col("is_won") == F.lit(True)).select(
        F.col("id").alias("deal_id"), "name", "amount")
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("long")
    return won.join(owners.join(booked, "deal_name_key"), "deal_id", "left").select(
        "deal_id", "name", "amount", F.coalesce(F.col("_sales"), F.lit(0)).cast("long").alias("transaction_count"),
        revenue.alias("booked_revenue"), "first_sale", "last_sale",
        (revenue.cast("decimal(20,0)") - F.col("amount")).cast("decimal(28,2)").alias("difference"))


def stage_durations(extracts: DataFrame) -> DataFrame:
    """How long deals stay in a stage before they move on, per stage and next stage.

    Versions of a deal that keep its stage are one stay, which lasts until the next stay
    begins. Stays that still last have no next stage and no length. Deals whose latest version is
    deleted are left out.
    """
    # The last extract that brought a version decides its stage.
    latest = F.max_by("StageName", F.struct("extract_id", "StageName"))
    versions = extracts.filter(F.col("Id").isNotNull()).groupBy("Id", "LastModifiedDate").agg(
        latest.alias("stage_name"), F.max("IsDeleted").alias("_deleted"))
    deleted = versions.groupBy("Id").agg(F.max_by("_deleted", "LastModifiedDate").alias("_gone")).filter("_gone")
    lasting = versions.drop("_deleted").join(deleted, "Id", "left_anti")
    marked = with_neighbours(lasting, ["Id"], "LastModifiedDate", prev_cols=["stage_name"])
    starts = marked.filter(~F.col("stage_name").eqNullSafe(F.col("_prev_stage_name"))).select(*lasting.columns)
    stays = with_neighbours(starts, ["Id"], "LastModifiedDate", next_cols=["stage_name", "LastModifiedDate"])
    lengths = stays.select(
        "stage_name", F.col("_next_stage_name").alias("next_stage"),
        (F.unix_micros("_next_LastModifiedDate") - F.unix_micros("LastModifiedDate")).alias("_micros")).checkpoint()
    totals = lengths.groupBy("stage_name", "next_stage").agg(
        F.count("*").alias("stays"), (F.avg("_micros") / MICROS_PER_DAY).alias("mean_days"))
    medians = exact_medians(lengths, ["stage_name", "next_stage"], "_micros").select(
        "stage_name", "next_stage", (F.col("median") / MICROS_PER_DAY).alias("median_days"))
    # Stays that still last have no length, so only pairs with a next stage have a median.
    return totals.join(medians, ["stage_name", "next_stage"], "left")


def deal_sales_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse.of(spark, base)
    return reconcile_deals(w.silver_transactions, w.silver_opportunity)


def deal_stage_durations(spark: SparkSession, base: str) -> DataFrame:
    return stage_durations(Warehouse.of(spark, base).raw("opportunity_extracts"))


def deal_conversion_by_lead_source(spark: SparkSession, base: str) -> DataFrame:
    return conversion_by_lead_source(Warehouse.of(spark, base).silver_opportunity)


def deal_funnel_by_stage(spark: SparkSession, base: str) -> DataFrame:
    return deal_funnel(Warehouse.of(spark, base).silver_opportunity)


def win_rate_by_owner(spark: SparkSession, base: str) -> DataFrame:
    return win_rate(Warehouse.of(spark, base).silver_opportunity)
