"""Traces returned lines to the purchases they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.asof import latest_before
from tillroll.operators.cleaning import returns, sales
from tillroll.storage import small_reads, stage


def returns_matched_to_sales(lines: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier sale of that product, if there is one.

    Several returns may point to one sale. Only sales of products that their customer returned
    take part in the search. It runs on its own, in tasks that read no more sales than they can
    sort in memory.
    """
    keys = ["customer_id", "stock_code"]
    columns = ["invoice_no", *keys, "invoice_ts", "quantity", "amount"]
    returned = stage(returns(lines).select(columns), "returned-lines")
    wanted = sales(lines).select(*keys, "invoice_ts", "invoice_no").join(returned.select(keys).distinct(), keys, "left_semi")
    with small_reads(lines.sparkSession):
        found = stage(latest_before(returned, wanted, keys, "invoice_ts", "invoice_no"), "matched-sales")
    matched = returned.join(found, [*keys, "invoice_ts"], "left")
    return matched.select(
        *columns,
        F.col("event_time").alias("sale_ts"),
        F.col("event_value").alias("sale_invoice_no"),
        F.datediff("invoice_ts", "event_time").alias("days_since_sale"),
    )
