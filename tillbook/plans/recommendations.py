"""Product recommendations from what all customers bought.

The chance that a customer buys a product is estimated from each product that the
customer has: the share of its sales that also held the other one, drawn
towards the other's share of all sales where there is little to go by. The score of a
product is the sum of these chances. A product that was never sold together with any of
the customer's scores by its popularity alone, so only the most popular of those
can be among the best, and no table of all customers by all products is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.basket import frequent_pairs
from tillbook.operators.popular import lookup_popular
from tillbook.operators.ranks import ranked
from tillbook.plans.warehouse import Warehouse

TOP = 10
#: Sales of average company that count beside a product's own, and products kept as its company.
PRIOR_SALES, COMPANIONS = 200.0, 50


def companions(fact: DataFrame, sales_of: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """(product_id, other, chance): the ``most`` products most often sold with each one, where that is at least twice."""
    pairs = frequent_pairs(fact, "transaction_id", "product_id", min_baskets=2)
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "baskets"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "baskets"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "other")
    return (both.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= most).join(sales_of, "product_id")
            .select("product_id", "other", (F.col("baskets") / (F.col("sales") + PRIOR_SALES)).alias("chance")))


def recommend(fact: DataFrame, products: DataFrame, top: int = TOP) -> DataFrame:
    """(customer_id, rank, product_id, score): for each customer of ``fact`` the ``top``
    products of ``products`` that none of the customer's sales names, or all if there are fewer.
    """
    own = fact.where("customer_id is not null")
    known = fact.where("product_id is not null and transaction_id is not null")
    bought = own.where("product_id is not null").select("customer_id", "product_id").distinct().checkpoint()
    sales_of = known.groupBy("product_id").agg(F.count_distinct("transaction_id").alias("sales")).checkpoint()
    offered = products.select("product_id").where("product_id is not null").distinct()
    total = F.coalesce(known.agg(F.count_distinct("transaction_id").cast("double")).scalar(), F.lit(0.0))
    popular = ranked(offered.join(sales_of, "product_id", "left").select(
        "product_id", (F.coalesce("sales", F.lit(0)) / F.greatest(total, F.lit(1.0))).alias("share")),
        [F.desc("share"), F.col("product_id")]).checkpoint()

    # How much of each customer's score rests on popularity, and how many popular products it takes at most.
    rests = lookup_popular(bought, sales_of, "product_id", F.desc("sales")).groupBy("customer_id").agg(
        F.sum(F.lit(PRIOR_SALES) / (F.col("sales") + PRIOR_SALES)).alias("weight"), F.count("*").alias("has"))
    customers = own.select("customer_id").distinct().join(rests, "customer_id", "left").select(
        "customer_id", F.coalesce("weight", F.lit(1.0)).alias("weight"), F.coalesce("has", F.lit(0)).alias("has")).checkpoint()
    by_rank = customers.select("customer_id", F.explode(F.sequence(F.lit(1), F.col("has") + top)).alias("rank"))
    # What a customer's purchases bring along has its share of all sales with it: the many candidates need no lookup by product.
    company = (companions(known, sales_of).join(popular.select(F.col("product_id").alias("other"), "share"), "other")
               .groupBy("product_id").agg(F.collect_list(F.struct("other", "chance", "share")).alias("company"))
               .join(sales_of, "product_id").checkpoint())
    with_company = lookup_popular(bought, company, "product_id", F.desc("sales")).select(
        "customer_id", F.explode("company").alias("c")).select("customer_id", F.col("c.other").alias("product_id"), "c.chance", "c.share")
    most_popular = lookup_popular(by_rank, popular, "rank", F.asc("rank")).select(
        "customer_id", "product_id", F.lit(0.0).alias("chance"), "share")
    scored = (with_company.unionByName(most_popular).groupBy("customer_id", "product_id")
              .agg(F.sum("chance").alias("chance"), F.max("share").alias("share"))
              .join(bought, ["customer_id", "product_id"], "left_anti").join(customers, "customer_id")
              .select("customer_id", "product_id", (F.col("chance") + F.col("weight") * F.col("share")).alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten products for each customer that the customer has not bought yet."""
    w = Warehouse.of(spark, base)
    return recommend(w.fact_sales, w.dim_product)
