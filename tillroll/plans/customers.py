"""What each known customer may buy next, and whether it will buy again."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators.cleaning import identified_sales
from tillroll.operators.pairs import pair_counts
from tillroll.plans.products import product_codes
from tillroll.runtime import ship_package_code
from tillroll.storage import stage

#: Pairs of products that a task has counters for at once.
PAIRS_AT_ONCE = 1 << 25

#: Similarities are added up as whole numbers of this size.
SIMILARITY_STEPS = 10**9


def similar_products(owned: DataFrame, products: DataFrame, neighbours: int) -> DataFrame:
    """The ``neighbours`` products most similar to each (``item``, ``other``, ``similarity``, ``place``).

    Two products are similar if many customers have both: their number over the root of the
    product of each one's buyers. ``owned`` has each customer's ``items``, ``products`` the number of
    buyers of each item.
    """
    both = pair_counts(owned, "customer_id", products.count() + 1, PAIRS_AT_ONCE)
    buyers = lambda end: products.select(F.col("item").alias(end), F.col("buyers").alias(f"{end}_buyers"))
    joint = both.join(buyers("a"), "a").join(buyers("b"), "b")
    share = F.round(F.col("n") / F.sqrt((F.col("a_buyers") * F.col("b_buyers")).cast("double")), 9).cast("decimal(10,9)")
    found = joint.select("a", "b", share.alias("similarity")).where("similarity > 0")
    found = found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "similarity")
    found = found.select(F.col("pair.a").alias("item"), F.col("pair.b").alias("other"), "similarity")
    nearest = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours)


def best_offers(near: Broadcast, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Picks each customer's ``n`` best products from the neighbours of its own ones.

    ``near`` holds two tables with one row per product: its neighbours, 0 for none, and their
    similarities as whole numbers.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, similarity = near.value
        for batch in batches:
            found = []
            for row in batch.column("items"):
                items = row.values.to_numpy()
                offered, at = np.unique(others[items], return_inverse=True)
                # Whole numbers below 2**53, so the sums are exact in any order.
                scores = np.bincount(at.ravel(), similarity[items].ravel())
                scores[np.isin(offered, items) | (offered == 0)] = 0
                best = np.lexsort((offered, -scores))[:n]
                best = best[scores[best] > 0]
                found.append((offered[best], scores[best] / SIMILARITY_STEPS))
            sizes = [len(items) for items, _ in found]
            customers = batch.column("customer_id").take(pa.array(np.repeat(np.arange(len(found)), sizes)))
            ranks = np.concatenate([np.arange(1, size + 1) for size in sizes] or [[]]).astype(np.int32)
            offers = [np.concatenate(part) for part in zip(*found, strict=True)] or [[], []]
            yield pa.RecordBatch.from_arrays(
                [customers, pa.array(offers[0], pa.int64()), pa.array(offers[1], pa.float64()), pa.array(ranks, pa.int32())],
                ["customer_id", "item", "score", "rank"],
            )

    return pick


def customer_recommendations(lines: DataFrame, n: int = 5, neighbours: int = 20) -> DataFrame:
    """The ``n`` products that each known customer hasn't bought and that best match what it has.

    A product's ``score`` is the sum of its similarities to those of the customer's products that
    have it among their nearest ``neighbours``. Only which products a customer has counts, not how
    often or under which spelling of the code.
    """
    sold = identified_sales(lines).select("customer_id", "stock_code").distinct()
    codes = product_codes(sold).where("product_code is not null")
    sold = stage(sold.join(codes, "stock_code").select("customer_id", "product_code").distinct(), "customer-products")
    # One row per product of the catalogue, numbered in the order of the codes.
    counted = sold.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers"))
    number = F.row_number().over(Window.orderBy("product_code")).cast("long")
    products = stage(counted.withColumn("item", number), "catalogue")
    items = F.array_sort(F.collect_list("item")).alias("items")
    owned = stage(sold.join(products, "product_code").groupBy("customer_id").agg(items), "customer-items")

    # A few neighbours per product of the catalogue, however many customers there are.
    near = similar_products(owned, products, neighbours).withColumn("similarity", (F.col("similarity") * SIMILARITY_STEPS).cast("long"))
    near = near.toPandas()
    tables = np.zeros((2, products.count() + 1, neighbours), np.int64)
    tables[:, near["item"], near["place"] - 1] = near["other"], near["similarity"]
    ship_package_code()
    pick = best_offers(lines.sparkSession.sparkContext.broadcast(tables), n)
    # Few bytes hold many products, so the customers are dealt by number and not by size.
    dealt = owned.repartition(4 * lines.sparkSession.sparkContext.defaultParallelism, "customer_id")
    ranked = dealt.mapInArrow(pick, "customer_id string, item long, score double, rank int")
    return ranked.join(F.broadcast(products), "item").select("customer_id", "product_code", "score", "rank")


# ---------------------------------------------------------------- repurchase

HABITS = ("recency", "days", "invoices", "spend", "last_quarter", "last_half", "pace")


def habits(daily: DataFrame, until: dt.date) -> DataFrame:
    """What each customer's sales up to the day ``until`` say about how it buys (``HABITS``).

    ``daily`` has one row per customer and day with a sale. Later days are not looked at.
    """
    ago = F.datediff(F.lit(until), "day")
    within = lambda days: F.count_if(ago < days).cast("double")
    log = lambda c: F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))
    known = daily.where(F.col("day") <= F.lit(until)).groupBy("customer_id").agg(
        F.min(ago).alias("recent"), F.max(ago).alias("first"), F.count(F.lit(1)).alias("n"), F.sum("invoices").alias("bills"),
        F.sum("revenue").alias("revenue"), within(90).alias("quarter"), within(180).alias("half"),
    )
    columns: dict[str, Column] = {
        "recency": log(F.col("recent")), "days": log(F.col("n")), "invoices": log(F.col("bills")),
        "spend": log(F.coalesce("revenue", F.lit(0))), "last_quarter": log(F.col("quarter")), "last_half": log(F.col("half")),
        "pace": F.col("n") / (F.col("first") + 30),
    }
    return known.select("customer_id", *(columns[name].alias(name) for name in HABITS))


def fit_repurchase(daily: DataFrame, until: dt.date, days: int) -> PipelineModel | None:
    """Learn from sales up to ``until`` which customers buy again within ``days`` days.

    The model sees habits up to ``days`` days earlier and learns who bought since. None if all
    customers did, or none.
    """
    cut = until - dt.timedelta(days)
    later = daily.where(F.col("day").between(F.lit(cut + dt.timedelta(1)), F.lit(until))).select("customer_id").distinct()
    known = habits(daily, cut).join(later.withColumn("again", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["again"])
    known = stage(known, "repurchase-training")
    if known.select("again").distinct().count() < 2:
        return None
    gather = VectorAssembler(inputCols=list(HABITS), outputCol="habits")
    scale = StandardScaler(inputCol="habits", outputCol="scaled", withMean=True).fit(gather.transform(known))
    learn = LogisticRegression(featuresCol="scaled", labelCol="again", regParam=0.05)
    return PipelineModel([gather, scale, learn.fit(scale.transform(gather.transform(known)))])


def customer_repurchase(lines: DataFrame, path: str, days: int = 90) -> DataFrame:
    """How likely each known customer was to buy again in the last ``days`` days, and whether it did.

    Scores rest on earlier sales alone. The model is saved under ``path``/model, for
    ``PipelineModel.load`` and :func:`habits`, and its quality under ``path``/quality: the share of
    pairs of a buyer and another customer in which the buyer has the higher score. If earlier
    sales can't show both outcomes, every score is 0.5 and nothing is saved.
    """
    sold = identified_sales(lines).where("invoice_ts is not null").withColumn("day", F.to_date("invoice_ts"))
    daily = sold.groupBy("customer_id", "day").agg(F.count_distinct("invoice_no").alias("invoices"), exact_sum("amount").alias("revenue"))
    daily = stage(daily, "customer-days")
    last = daily.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    until = last - dt.timedelta(days)
    later = daily.where(F.col("day") > F.lit(until)).select("customer_id").distinct().withColumn("bought_again", F.lit(True))
    known = habits(daily, until).join(later, "customer_id", "left").fillna(False, ["bought_again"])
    model = fit_repurchase(daily, until, days)
    if model is None:
        return known.select("customer_id", F.lit(0.5).alias("score"), "bought_again")
    # Sums in another order change the last digits of a model's weights, not the rounded scores.
    score = F.round(vector_to_array("probability")[1], 6).alias("score")
    scored = stage(model.transform(known).select("customer_id", score, "bought_again"), "repurchase-scores")
    model.write().overwrite().save(f"{path}/model")
    rated = scored.select("score", F.col("bought_again").cast("double").alias("label"))
    quality = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rated)
    report = lines.sparkSession.createDataFrame([(until, days, quality)], "until date, days int, pairs_in_order double")
    report.coalesce(1).write.mode("overwrite").json(f"{path}/quality")
    return scored
