"""Reports per product: its one name, its usual price, and how it should be kept in stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, line_amount
from tillroll.functions.texts import tidy
from tillroll.operators.cleaning import sales
from tillroll.operators.running import running_total
from tillroll.storage import stage


def product_codes(lines: DataFrame) -> DataFrame:
    """``product_code`` of every delivered spelling of a stock code (``stock_code``), NULL if it is blank."""
    codes = lines.select("stock_code").where(F.col("stock_code").isNotNull()).distinct()
    return codes.select("stock_code", tidy("stock_code").alias("product_code"))


def product_master(lines: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """One row per product, whatever the spelling of its code and name.

    ``description`` is the tidied name found on most lines, the first by code point among equals.
    ``n_spellings`` counts the delivered spellings of the code; units and revenue are those of
    sales. Lines are first added up per pair of code and name, so each text is tidied once, not
    once a line. ``codes`` takes a stored result of :func:`product_codes`.
    """
    sale = F.col("quantity") > 0
    pairs = lines.where(F.col("stock_code").isNotNull()).groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(sale, F.col("quantity"))).alias("units"),
        exact_sum(F.when(sale, F.col("amount"))).alias("revenue"),
    )
    pairs = stage(pairs, "product-names")
    codes = product_codes(pairs) if codes is None else codes
    named = pairs.join(codes.where("product_code is not null"), "stock_code").withColumn("description", tidy("description"))
    names = named.groupBy("product_code", "description").agg(
        (-F.sum("n")).alias("order"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    best = F.min(F.when(F.col("description").isNotNull(), F.struct("order", "description")))
    merged = names.groupBy("product_code").agg(
        best["description"].alias("description"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    )
    spellings = codes.groupBy("product_code").agg(F.count(F.lit(1)).alias("n_spellings"))
    return merged.join(spellings, "product_code").select(
        "product_code",
        "description",
        "n_spellings",
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def typical_prices(lines: DataFrame) -> DataFrame:
    """The lower median of each product's positive prices (``stock_code``, ``typical_price``), exactly.

    Lines are counted per product and price first; only the different prices of a product are
    put in order.
    """
    priced = lines.where((F.col("unit_price") > 0) & F.col("stock_code").isNotNull())
    counted = priced.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    by_code = Window.partitionBy("stock_code")
    up_to = F.sum("n").over(by_code.orderBy("unit_price"))
    halves = counted.select("stock_code", "unit_price", (2 * up_to >= F.sum("n").over(by_code)).alias("half"))
    return halves.where("half").groupBy("stock_code").agg(F.min("unit_price").alias("typical_price"))


def mispriced_lines(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Lines priced at more than ``factor`` times, or less than that part of, the product's usual price.

    ``typical_amount`` is what the line would come to at the usual price.
    """
    typical = stage(typical_prices(lines), "typical-prices")

    def over(high: str, low: str) -> Column:
        # Compared as decimals, since ten times 0.07 is more than 0.7 in binary; extreme prices as they are.
        exact = [F.nullif(F.col(c).try_cast("decimal(27,9)"), F.lit(0)) for c in (high, low)]
        return F.coalesce(exact[0] > exact[1] * factor, F.col(high) > F.col(low) * factor)

    priced = lines.where("unit_price > 0").join(typical, "stock_code")
    return priced.where(over("unit_price", "typical_price") | over("typical_price", "unit_price")).select(
        "invoice_no", "stock_code", "quantity", "unit_price", "amount", "typical_price",
        line_amount("quantity", "typical_price").alias("typical_amount"),
    )


def product_stock_classes(lines: DataFrame) -> DataFrame:
    """Products by their share of revenue (A, B, C) and the steadiness of their monthly demand (X, Y, Z).

    A products make up the first 80 % of revenue, B products the next 15 %. ``variation`` is the
    standard deviation of monthly units over their mean, over all months from the first sale of
    any product to the last.
    """
    sold = sales(lines).where(F.col("stock_code").isNotNull())
    everything = sales(lines).agg(F.min("year_month").alias("first"), F.max("year_month").alias("last")).first()
    first, last = (int(m[:4]) * 12 + int(m[5:]) if m else 0 for m in everything)
    months = F.lit(last - first + 1).cast("double")
    monthly = sold.groupBy("stock_code", "year_month").agg(F.sum("quantity").alias("units"), exact_sum("amount").alias("revenue"))
    dated = F.when(F.col("year_month").isNotNull(), F.col("units").cast("decimal(19,0)"))
    products = monthly.groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue"), F.sum(dated).alias("units"), F.sum(dated * dated).alias("squares")
    )
    cents = F.greatest(F.coalesce("revenue", F.lit(0)), F.lit(0)) * 100
    products = stage(products.withColumn("cents", cents.cast("long")), "product-demand")
    total = F.lit(products.agg(F.sum("cents")).first()[0] or 0).cast("decimal(25,0)")

    order = [F.col("revenue").desc_nulls_last(), F.col("stock_code")]
    ranked = running_total(products, [], order, "up_to", "cents")
    before = (F.col("up_to") - F.col("cents")).cast("decimal(25,0)")
    squared = months * F.col("squares").cast("double") / F.pow(F.col("units").cast("double"), 2) - 1
    variation = F.sqrt(F.when(squared < 0, 0.0).otherwise(squared))
    value = F.when(F.coalesce("cents", F.lit(0)) <= 0, "C").when(before * 100 < total * 80, "A").when(before * 100 < total * 95, "B")
    return ranked.withColumn("variation", variation).select(
        "stock_code",
        F.col("revenue").cast("double").alias("revenue"),
        value.otherwise("C").alias("value_class"),
        "variation",
        F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z").alias("demand_class"),
    )


def revenue_change_causes(lines: DataFrame, before: int = 2023, after: int = 2024) -> DataFrame:
    """Per product, how much of its change in revenue between two years came from units and from price.

    ``volume_effect`` is what the change in units would have brought at the earlier mean price, to the
    nearest cent; the price made the rest. A product without an earlier sale has no price effect.
    """
    year = F.year("invoice_ts")
    sold = sales(lines).where(year.isin(before, after) & F.col("stock_code").isNotNull())
    of = lambda which, c: F.when(F.col("year") == which, F.col(c))
    yearly = sold.groupBy("stock_code", year.alias("year")).agg(F.sum("quantity").alias("units"), exact_sum("amount").alias("revenue"))
    yearly = stage(yearly, "yearly-sales")
    named = yearly.join(product_codes(yearly).where("product_code is not null"), "stock_code")
    zero = F.lit(0)
    both = named.groupBy("product_code").agg(*(
        F.coalesce(F.sum(of(which, c)), zero).alias(f"{c}_{name}") for c in ("units", "revenue") for name, which in (("before", before), ("after", after))
    ))
    # In whole cents, so that halves are rounded exactly.
    whole = lambda c: c.cast("decimal(18,0)")
    change = whole(F.col("units_after") - F.col("units_before")) * whole(F.col("revenue_before") * 100)
    counted = both.withColumn("change", change).withColumn("units", whole(F.col("units_before")))
    cents = F.signum("change").cast("long") * F.expr("(2 * abs(change) + units) div nullif(2 * units, 0)")
    volume = F.coalesce((cents.cast("decimal(18,0)") / 100).cast("decimal(20,2)"), F.col("revenue_after"))
    price = F.col("revenue_after") - F.col("revenue_before") - F.col("volume")
    return counted.withColumn("volume", volume).select(
        "product_code", "units_before", "units_after",
        *(F.col(c).cast("double").alias(c) for c in ("revenue_before", "revenue_after")),
        F.col("volume").cast("double").alias("volume_effect"), price.cast("double").alias("price_effect"),
    )
