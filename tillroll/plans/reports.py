"""The business reports, each a lazy function of the clean fact table.

Every function takes the output of :func:`tillroll.operators.cleaning.clean_lines` and
returns a ``DataFrame`` without running a job. Money sums are exact decimal sums returned
as doubles. Aggregations are split by Spark into a map-side partial step and a final
step, so a hot key (one wholesale customer, one large country) is combined inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import (
    count_mean_rounded,
    exact_sum,
    mean_rounded,
    money_sum,
    percent_half_even,
    percent_half_up,
)
from tillroll.operators.cleaning import foreign_sales, identified_sales, returns, sales
from tillroll.operators.ranking import order_desc, top_k, top_n_per_group

HOME = "United Kingdom"


def distinct_with_null(c: str):
    """Distinct values of ``c`` with NULL counted as one value, as an aggregate column."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


# ---------------------------------------------------------------- scalar answers


def raw_row_count(raw: DataFrame) -> DataFrame:
    """Rows read, before cleaning: ``n_rows``."""
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


def clean_row_count(lines: DataFrame) -> DataFrame:
    """Rows left by cleaning: ``n_clean_rows``."""
    return lines.agg(F.count(F.lit(1)).alias("n_clean_rows"))


def invoice_count(lines: DataFrame) -> DataFrame:
    """Distinct invoice numbers over all clean lines, returns included; NULL is one invoice."""
    return lines.agg(distinct_with_null("invoice_no").cast("bigint").alias("n_invoices"))


def customer_count(lines: DataFrame) -> DataFrame:
    """Distinct known customers over all clean lines, including those who only returned."""
    return lines.agg(F.count_distinct("customer_id").cast("bigint").alias("n_customers"))


def total_revenue(lines: DataFrame) -> DataFrame:
    """Gross revenue of sales: returns are left out, not subtracted."""
    return sales(lines).agg(money_sum("amount").alias("revenue"))


def invoice_values(lines: DataFrame) -> DataFrame:
    """Per invoice with a sale: its sales value, sale lines and units (NULL is one invoice)."""
    return (
        sales(lines)
        .groupBy("invoice_no")
        .agg(
            F.round(exact_sum("amount"), 2).cast("double").alias("total"),
            F.count(F.lit(1)).alias("n_sale_lines"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )


def _invoice_totals(lines: DataFrame) -> DataFrame:
    return sales(lines).groupBy("invoice_no").agg(exact_sum("amount").alias("total"))


def average_ticket(lines: DataFrame) -> DataFrame:
    """Mean sales value of invoices that have a sale; not revenue divided by invoices."""
    return _invoice_totals(lines).agg(mean_rounded("total").alias("avg_ticket"))


def invoice_value_stats(lines: DataFrame) -> DataFrame:
    """Smallest, largest and mean invoice sales value."""
    return _invoice_totals(lines).agg(
        F.min("total").cast("double").alias("min_total"),
        F.max("total").cast("double").alias("max_total"),
        mean_rounded("total").alias("avg_total"),
    )


def invoice_line_counts(lines: DataFrame) -> DataFrame:
    """Per invoice: lines with a stock code (repeats and returns included) and whether it holds a return."""
    return lines.groupBy("invoice_no").agg(
        F.count("stock_code").alias("n_lines"),
        F.bool_or("is_return").alias("has_return"),
    )


def lines_per_invoice(lines: DataFrame) -> DataFrame:
    """Minimum, maximum and mean number of product lines per invoice."""
    return invoice_line_counts(lines).agg(
        F.min("n_lines").cast("bigint").alias("min_lines"),
        F.max("n_lines").cast("bigint").alias("max_lines"),
        count_mean_rounded("n_lines").alias("avg_lines"),
    )


def invoice_size_distribution(lines: DataFrame) -> DataFrame:
    """How many invoices have each number of product lines."""
    return (
        invoice_line_counts(lines)
        .groupBy("n_lines")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
        .orderBy("n_lines")
    )


def return_rate(lines: DataFrame) -> DataFrame:
    """Share of invoices with at least one returned line; the invoice prefix plays no part."""
    per_invoice = lines.groupBy("invoice_no").agg(F.bool_or("is_return").alias("has_return"))
    counts = per_invoice.agg(
        F.count_if("has_return").cast("bigint").alias("n_return_invoices"),
        F.count(F.lit(1)).cast("bigint").alias("n_invoices"),
    )
    return counts.select(
        "n_return_invoices",
        "n_invoices",
        percent_half_even("n_return_invoices", "n_invoices").alias("return_pct"),
    )


# ---------------------------------------------------------------- rankings


def products_by_units(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Products ranked by units sold, grouped by code and description as written."""
    agg = sales(lines).groupBy("stock_code", "description").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    return top_k(agg, "units", ["stock_code", "description"], k)


def top_product_by_units(lines: DataFrame) -> DataFrame:
    """The best-selling product by units; no row when there is no sale."""
    return products_by_units(lines, k=1)


def customers_by_spend(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Known customers ranked by sales revenue over every country."""
    agg = identified_sales(lines).groupBy("customer_id").agg(money_sum("amount").alias("revenue"))
    return top_k(agg, "revenue", ["customer_id"], k)


def top_customer_by_spend(lines: DataFrame) -> DataFrame:
    """The known customer with the highest sales revenue."""
    return customers_by_spend(lines, k=1)


def top_foreign_countries(lines: DataFrame, home: str = HOME, k: int = 5) -> DataFrame:
    """The ``k`` countries with the most sales revenue outside ``home`` (exact comparison)."""
    agg = foreign_sales(lines, home).groupBy("country").agg(money_sum("amount").alias("revenue"))
    return top_k(agg, "revenue", ["country"], k)


def months_by_revenue(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Calendar months (year and month) ranked by sales revenue; unparsed dates form a NULL month."""
    agg = sales(lines).groupBy("year_month").agg(money_sum("amount").alias("revenue"))
    return top_k(agg, "revenue", ["year_month"], k)


def best_month_by_revenue(lines: DataFrame) -> DataFrame:
    """The calendar month with the highest sales revenue."""
    return months_by_revenue(lines, k=1)


def customer_country_revenue(lines: DataFrame) -> DataFrame:
    """Sales revenue of each known customer in each country (NULL country a group)."""
    return identified_sales(lines).groupBy("country", "customer_id").agg(
        money_sum("amount").alias("revenue")
    )


def top_customers_by_country(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` biggest known customers by sales revenue within each country."""
    top = top_n_per_group(customer_country_revenue(lines), ["country"], "revenue", ["customer_id"], n)
    return top.select("country", "customer_id", "revenue", "rank").orderBy(
        F.col("country").asc_nulls_first(), "rank"
    )


def product_dimension(lines: DataFrame) -> DataFrame:
    """One description per product code: the smallest non-NULL one by code point.

    The (code, description) pairs are deduplicated first with a hash aggregation, so the
    string ``min`` (which Spark evaluates with a sort-based aggregate) only sees the few
    distinct pairs rather than every line.
    """
    pairs = lines.select("stock_code", "description").distinct()
    # min_by(x, x) equals min(x) (NULLs ignored); it is used because the optimizer drops a
    # distinct under a plain min as redundant, which would bring back the sort of every line.
    return pairs.groupBy("stock_code").agg(F.min_by("description", "description").alias("description"))


def products_by_revenue(lines: DataFrame, k: int | None = None) -> DataFrame:
    """Products ranked by sales revenue, each with its one description from the dimension.

    The revenue and the dimension are both keyed by stock code, so they come from one
    scan: a hash aggregation by (code, description) sums sales and marks codes with a
    sale, then a small aggregation by code adds up revenue and takes the smallest
    description. This replaces two aggregations and a join. The NULL code keeps a NULL
    description, as an equi-join would give it.
    """
    sale = F.col("quantity") > 0
    by_pair = lines.groupBy("stock_code", "description").agg(
        exact_sum(F.when(sale, F.col("amount"))).alias("rev"),
        F.max(sale.cast("int")).alias("has_sale"),
    )
    agg = by_pair.groupBy("stock_code").agg(
        F.sum("rev").cast("double").alias("revenue"),
        F.min("description").alias("dim_description"),
        F.max("has_sale").alias("has_sale"),
    )
    joined = agg.where(F.col("has_sale") == 1).select(
        "stock_code",
        "revenue",
        F.when(F.col("stock_code").isNotNull(), F.col("dim_description")).alias("description"),
    )
    return top_k(joined, "revenue", ["stock_code"], k)


def products_by_revenue_join(lines: DataFrame, k: int | None = None) -> DataFrame:
    """:func:`products_by_revenue` written as a left join of sales revenue to the dimension.

    Kept for callers that already hold a product dimension table; Spark chooses the join
    strategy from the sides' sizes.
    """
    revenue = sales(lines).groupBy("stock_code").agg(money_sum("amount").alias("revenue"))
    joined = revenue.join(product_dimension(lines), on="stock_code", how="left")
    return top_k(joined.select("stock_code", "revenue", "description"), "revenue", ["stock_code"], k)


# ---------------------------------------------------------------- country and time views


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Sales revenue, units and invoices for every country, home market included."""
    agg = sales(lines).groupBy("country").agg(
        money_sum("amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        distinct_with_null("invoice_no").cast("bigint").alias("n_invoices"),
    )
    return order_desc(agg, "revenue", ["country"])


def revenue_by_country_month(lines: DataFrame) -> DataFrame:
    """Sales revenue and units per country and calendar month."""
    return sales(lines).groupBy("country", "year_month").agg(
        money_sum("amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def revenue_share_by_country(lines: DataFrame) -> DataFrame:
    """Each country's share of total sales revenue, in percent.

    The total is a one-row aggregate of the per-country table, broadcast to its rows.
    """
    per_country = sales(lines).groupBy("country").agg(exact_sum("amount").alias("rev"))
    total = per_country.agg(F.sum("rev").alias("total"))
    return per_country.join(F.broadcast(total)).select(
        "country",
        F.col("rev").cast("double").alias("revenue"),
        F.when(F.col("total") != 0, percent_half_up(F.col("rev"), F.col("total"), scale=2)).alias("share_pct"),
    )


def monthly_invoice_count(lines: DataFrame) -> DataFrame:
    """Invoices with a line in each calendar month; an invoice can count in two months."""
    return lines.groupBy("year_month").agg(
        distinct_with_null("invoice_no").cast("bigint").alias("n_invoices")
    )


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Known customers with a sale in each month (months with sales only)."""
    return sales(lines).groupBy("year_month").agg(
        F.count_distinct("customer_id").cast("bigint").alias("n_customers")
    )


def monthly_average_ticket(lines: DataFrame) -> DataFrame:
    """Mean sales value per invoice within each month, and the number of invoices averaged."""
    per_invoice = sales(lines).groupBy("year_month", "invoice_no").agg(exact_sum("amount").alias("total"))
    return per_invoice.groupBy("year_month").agg(
        mean_rounded("total").alias("avg_ticket"),
        F.count("total").alias("n_invoices"),
    )


def monthly_return_rate(lines: DataFrame) -> DataFrame:
    """Share of invoices with a returned line in each month."""
    per_invoice = lines.groupBy("year_month", "invoice_no").agg(F.bool_or("is_return").alias("r"))
    counts = per_invoice.groupBy("year_month").agg(
        F.count_if("r").cast("bigint").alias("n_return_invoices"),
        F.count(F.lit(1)).cast("bigint").alias("n_invoices"),
    )
    return counts.select(
        "year_month",
        "n_return_invoices",
        "n_invoices",
        percent_half_even("n_return_invoices", "n_invoices").alias("return_pct"),
    )


def net_amount_by_month(lines: DataFrame) -> DataFrame:
    """Sales, returns and their net value per month; zero or NULL quantities add nothing."""
    q = F.col("quantity")
    agg = lines.groupBy("year_month").agg(
        F.coalesce(exact_sum(F.when(q > 0, F.col("amount"))), F.lit(0)).alias("g"),
        F.coalesce(exact_sum(F.when(q < 0, F.col("amount"))), F.lit(0)).alias("r"),
    )
    return agg.select(
        "year_month",
        F.col("g").cast("double").alias("gross"),
        F.col("r").cast("double").alias("returned"),
        (F.col("g") + F.col("r")).cast("double").alias("net"),
    )


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Sales revenue and lines by wall-clock hour of the day."""
    dated = sales(lines).where(F.col("invoice_ts").isNotNull())
    return (
        dated.groupBy(F.hour("invoice_ts").alias("hour"))
        .agg(money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
        .orderBy("hour")
    )


def weekday_sales_profile(lines: DataFrame) -> DataFrame:
    """Sales revenue and invoices by day of week, 1 = Monday to 7 = Sunday."""
    dated = sales(lines).where(F.col("invoice_ts").isNotNull())
    # dayofweek gives 1 = Sunday; shift so that Monday is 1.
    weekday = (F.dayofweek("invoice_ts") + F.lit(5)) % F.lit(7) + F.lit(1)
    return (
        dated.groupBy(weekday.alias("weekday"))
        .agg(
            money_sum("amount").alias("revenue"),
            distinct_with_null("invoice_no").cast("bigint").alias("n_invoices"),
        )
        .orderBy("weekday")
    )


# ---------------------------------------------------------------- customers and products


def customer_first_last_purchase(lines: DataFrame) -> DataFrame:
    """First and last sale time, invoices and revenue of each known customer."""
    return identified_sales(lines).groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        distinct_with_null("invoice_no").cast("bigint").alias("n_invoices"),
        money_sum("amount").alias("revenue"),
    )


def customer_count_by_country(lines: DataFrame) -> DataFrame:
    """Known customers and guest invoices per country; a customer can count in two countries."""
    guest = F.col("customer_id").isNull()
    guest_invoice = F.when(guest, F.col("invoice_no"))
    guest_null_invoice = F.max((guest & F.col("invoice_no").isNull()).cast("int"))
    return lines.groupBy("country").agg(
        F.count_distinct("customer_id").cast("bigint").alias("n_customers"),
        (F.count_distinct(guest_invoice) + F.coalesce(guest_null_invoice, F.lit(0)))
        .cast("bigint")
        .alias("n_guest_invoices"),
    )


def customers_in_several_countries(lines: DataFrame) -> DataFrame:
    """Known customers whose lines name more than one country, with those countries."""
    pairs = (
        lines.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .select("customer_id", "country")
        .distinct()
    )
    per_customer = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.array_join(F.array_sort(F.collect_list("country")), "|").alias("countries"),
    )
    return per_customer.where(F.col("n_countries") >= 2)


def product_description_variants(lines: DataFrame) -> DataFrame:
    """Product codes sold under more than one description, with the descriptions."""
    pairs = (
        lines.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .select("stock_code", "description")
        .distinct()
    )
    per_code = pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_descriptions"),
        F.array_join(F.array_sort(F.collect_list("description")), "|").alias("descriptions"),
    )
    return per_code.where(F.col("n_descriptions") >= 2)


def top_products_by_country(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most sales revenue within each country."""
    agg = sales(lines).groupBy("country", "stock_code").agg(money_sum("amount").alias("revenue"))
    top = top_n_per_group(agg, ["country"], "revenue", ["stock_code"], n)
    return top.select("country", "stock_code", "revenue", "rank")


def top_products_by_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products with most units sold in each calendar month."""
    agg = sales(lines).groupBy("year_month", "stock_code").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    top = top_n_per_group(agg, ["year_month"], "units", ["stock_code"], n)
    return top.select("year_month", "stock_code", "units", "rank")


def nonpositive_price_sales(lines: DataFrame) -> DataFrame:
    """Sale lines with a zero or negative unit price, per product code."""
    return (
        sales(lines)
        .where(F.col("unit_price") <= 0)
        .groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("amount").alias("amount"),
        )
    )


# ---------------------------------------------------------------- returns


def return_lines(lines: DataFrame) -> DataFrame:
    """All clean lines that are returns, repeated lines kept."""
    return returns(lines)


def return_invoices(lines: DataFrame) -> DataFrame:
    """Invoices holding returns, with the returned units (positive) and value (negative)."""
    return returns(lines).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n_return_lines"),
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        money_sum("amount").alias("returned_amount"),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Returned units, value and invoices per product code."""
    return returns(lines).groupBy("stock_code").agg(
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        money_sum("amount").alias("returned_amount"),
        distinct_with_null("invoice_no").cast("bigint").alias("n_return_invoices"),
    )


def returns_by_country(lines: DataFrame) -> DataFrame:
    """Returned units per country beside sold units, with the returned share of units."""
    q = F.col("quantity")
    agg = (
        lines.where((q > 0) | F.col("is_return"))
        .groupBy("country")
        .agg(
            F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
            F.coalesce(-F.sum(F.when(F.col("is_return"), q)), F.lit(0)).cast("bigint").alias("returned_units"),
        )
    )
    return agg.select(
        "country",
        "sold_units",
        "returned_units",
        F.when(F.col("sold_units") != 0, percent_half_up("returned_units", "sold_units")).alias(
            "return_unit_pct"
        ),
    )


def prefix_vs_return_check(lines: DataFrame) -> DataFrame:
    """Invoice number prefixes beside actual returns: a 'C' prefix does not make a return."""
    inv = F.col("invoice_no")
    prefix = (
        F.when(inv.isNull(), F.lit("NULL"))
        .when(inv.startswith("C"), F.lit("C"))
        .when(inv.startswith("A"), F.lit("A"))
        .when(inv.rlike("^[0-9]"), F.lit("digit"))
        .otherwise(F.lit("other"))
    )
    per_invoice = lines.groupBy("invoice_no").agg(
        F.bool_or("is_return").alias("any_return"),
        F.bool_and("is_return").alias("all_return"),
    )
    return (
        per_invoice.groupBy(prefix.alias("prefix_class"))
        .agg(
            F.count(F.lit(1)).alias("n_invoices"),
            F.count_if("any_return").cast("bigint").alias("n_with_return"),
            F.count_if("all_return").cast("bigint").alias("n_all_return"),
        )
    )


# ---------------------------------------------------------------- customer cohorts


def _customer_months(lines: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with a sale; the pairs are few per customer, so a
    customer holding many lines adds only a handful of rows to the later joins."""
    return (
        identified_sales(lines)
        .where(F.col("year_month").isNotNull())
        .select("customer_id", "year_month")
        .distinct()
    )


def monthly_new_customers(lines: DataFrame) -> DataFrame:
    """Known customers by the calendar month of their first dated sale."""
    first = _customer_months(lines).groupBy("customer_id").agg(F.min("year_month").alias("year_month"))
    return first.groupBy("year_month").agg(F.count(F.lit(1)).alias("n_new_customers")).orderBy("year_month")


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again 0, 1, 2, ... months later.

    cohort: month of a customer's first dated sale; months_since: months from the cohort
    month to a month with a sale; n_customers: cohort members buying in that month;
    retention_pct: their share of the cohort, rounded half away from zero.
    """
    activity = _customer_months(lines)
    first = activity.groupBy("customer_id").agg(F.min("year_month").alias("cohort"))

    def month_index(c: str):
        return F.substring(F.col(c), 1, 4).cast("int") * 12 + F.substring(F.col(c), 6, 2).cast("int")

    joined = activity.join(first, on="customer_id")
    counts = joined.groupBy("cohort", (month_index("year_month") - month_index("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, on="cohort").select(
        "cohort",
        F.col("months_since").cast("int"),
        F.col("n_customers").cast("bigint"),
        percent_half_up("n_customers", "cohort_size").alias("retention_pct"),
    )
