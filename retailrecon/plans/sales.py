"""Sales reports over order lines: headline metrics, breakdowns, trends, rates.

Every report first restricts the order lines with literal predicates on
``stage`` and ``day`` (pushed into the Parquet scan), then drops replayed
duplicate rows only where a sum is taken, aggregates once per key and day, and
only then compares periods, so the comparison works on a handful of rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import division_bucket, platform_bucket, DIVISION_MEMBERS
from ..functions.dates import (as_date, comparison_days, comparison_periods, date_spine, day_between, day_in,
                               month_bounds)
from ..functions.numbers import money, ratio_decimal, safe_ratio
from ..operators.relational import upper_median
from ..operators.compare import compare_days
from ..operators.filters import filter_division, filter_exclusions, filter_platform, filter_shop_type
from ..session import work_path
from ..tables import distinct_rows, read_table
from .common import not_return, sales_of, stage_is
from .periods import compare_periods, trend

DEFAULT_DAY = "2025-06-30"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


# --------------------------------------------------------------------------- overview

def _sales_measures(stage: str):
    """Aggregates and derived metrics of the headline report for one stage."""
    aggs = [F.sum("sale_amount").alias("amount"),
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("parcel_id").alias("parcels"),
            F.countDistinct("customer_id").alias("customers")]
    if stage in ("paid", "shipped"):
        aggs += [F.sum("cash_paid").alias("cash_paid"), F.sum("net_sales").alias("net_sales")]
    if stage == "shipped":
        aggs += [F.sum("gross_profit").alias("gross_profit")]
    derived = {
        "amount_per_order": ratio_decimal("amount", "orders", 2),
        "amount_per_customer": ratio_decimal("amount", "customers", 2),
    }
    if stage == "shipped":
        derived["margin"] = ratio_decimal("gross_profit", "net_sales", 4)
    return aggs, derived


def sales_overview(lines: DataFrame, stage: str = "paid", day=DEFAULT_DAY) -> DataFrame:
    """Headline metrics of one stage on a day, with prior-day, week and year changes.

    Amount, orders, parcels, customers and amounts per order and customer; paid
    and shipped add cash paid and net sales, shipped adds gross profit and margin.
    """
    days = comparison_days(day)
    aggs, derived = _sales_measures(stage)
    rows = distinct_rows(lines.filter(sales_of(stage) & day_in("day", days.values())), [
        "day", "order_id", "parcel_id", "customer_id", "sale_amount", "cash_paid", "net_sales", "gross_profit"])
    per_day = rows.groupBy("day").agg(*aggs)
    for name, expr in derived.items():
        per_day = per_day.withColumn(name, expr)
    metrics = [c for c in per_day.columns if c != "day"]
    return compare_days(per_day, [], metrics, days)


def sales_by_division(lines: DataFrame, stage: str = "paid", day=DEFAULT_DAY) -> DataFrame:
    """Amount, orders, customers and amount per order per division bucket, with changes."""
    days = comparison_days(day)
    rows = distinct_rows(lines.filter(sales_of(stage) & day_in("day", days.values())),
                         ["day", "division_id", "order_id", "customer_id", "sale_amount"])
    per_day = (rows.withColumn("member", division_bucket("division_id"))
               .groupBy("member", "day")
               .agg(F.sum("sale_amount").alias("amount"),
                    F.countDistinct("order_id").alias("orders"),
                    F.countDistinct("customer_id").alias("customers"))
               .withColumn("amount_per_order", ratio_decimal("amount", "orders", 2)))
    return compare_days(per_day, ["member"], ["amount", "orders", "customers", "amount_per_order"], days)


def sales_by_platform(lines: DataFrame, stage: str = "paid", day=DEFAULT_DAY) -> DataFrame:
    """Amount and orders per client platform bucket, with changes."""
    days = comparison_days(day)
    rows = distinct_rows(lines.filter(sales_of(stage) & day_in("day", days.values())),
                         ["day", "source", "platform", "order_id", "sale_amount"])
    per_day = (rows.withColumn("member", platform_bucket())
               .groupBy("member", "day")
               .agg(F.sum("sale_amount").alias("amount"),
                    F.countDistinct("order_id").alias("orders")))
    return compare_days(per_day, ["member"], ["amount", "orders"], days)


def sales_trend(lines: DataFrame, stage: str = "paid", day=DEFAULT_DAY, days: int = 7) -> DataFrame:
    """Daily amount and orders over the ``days`` days ending on ``day``; empty days are 0."""
    end = as_date(day)
    start = end - dt.timedelta(days=days - 1)
    rows = distinct_rows(lines.filter(sales_of(stage) & day_between("day", start, end)), ["day", "order_id", "sale_amount"])
    per_day = rows.groupBy("day").agg(F.sum("sale_amount").alias("amount"),
                                      F.countDistinct("order_id").alias("orders"))
    spine = date_spine(lines.sparkSession, start, end)
    return (spine.join(per_day, "day", "left")
            .select("day",
                    money(F.coalesce("amount", F.lit(0))).alias("amount"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def cancel_rate(lines: DataFrame, day=DEFAULT_DAY, days: int = 7) -> DataFrame:
    """Distinct cancelled orders over distinct paid orders x 100, per bucket and day.

    Only distinct counts are taken, so replayed duplicates need no removal.
    """
    end = as_date(day)
    start = end - dt.timedelta(days=days - 1)
    cancelled = stage_is("cancelled")
    paid = sales_of("paid")
    rows = lines.filter(day_between("day", start, end) & (cancelled | paid))
    agg = (rows.withColumn("member", division_bucket("division_id"))
           .groupBy("day", "member")
           .agg(F.countDistinct(F.when(cancelled, F.col("order_id"))).alias("cancelled"),
                F.countDistinct(F.when(paid, F.col("order_id"))).alias("paid")))
    return (agg.filter((F.col("cancelled") > 0) & (F.col("paid") > 0))
            .select("day", "member", "cancelled", "paid",
                    safe_ratio("cancelled", "paid", 2, scale=100).alias("rate")))


def order_frequency_stats(lines: DataFrame, month: str = "2025-06") -> DataFrame:
    """Max, min, mean and upper median of distinct paid orders per customer in a month.

    The upper median is the element at index ``k // 2`` of the ascending values;
    ``percentile_disc`` over the descending order picks exactly that element
    and keeps only a value-to-count map per group, so it scales with the
    number of distinct order counts, not with customers.
    """
    start, end = month_bounds(month)
    rows = lines.filter(sales_of("paid") & day_between("day", start, end)
                        & ~F.col("product_type").eqNullSafe(98))
    per_customer = rows.groupBy("customer_id").agg(F.countDistinct("order_id").alias("n"))
    return per_customer.agg(
        F.count("*").alias("customers"),
        F.max("n").alias("max_orders"),
        F.min("n").alias("min_orders"),
        ratio_decimal(F.sum("n"), F.count("*"), 2).cast("double").alias("mean_orders"),
        upper_median("n").cast("bigint").alias("median_orders"),
    ).filter(F.col("customers") > 0)


# ------------------------------------------------------------------- mergeable states

def build_daily_buyer_state(lines: DataFrame, start, end, state_path: str) -> None:
    """Write per-day, per-bucket sums and customer sets for paid sale rows.

    Customer sets are Spark bitmaps: ``bitmap_bucket_number`` splits the id
    space into 32,768-id chunks, and each chunk's members are one bitmap, so a
    state row is at most 4 KiB whatever the number of lines.  The two state
    tables are partitioned by day and overwritten per day, so a day can be
    rebuilt alone.
    """
    rows = lines.filter(sales_of("paid") & day_between("day", start, end)) \
        .withColumn("member", division_bucket("division_id"))
    amounts = (distinct_rows(rows).groupBy("day", "member")
               .agg(F.sum("sale_amount").alias("amount")))
    buyers = (rows.select("day", "member", "customer_id").filter(F.col("customer_id").isNotNull())
              .groupBy("day", "member", F.bitmap_bucket_number("customer_id").alias("chunk"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("bits")))
    (amounts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{state_path}/amounts"))
    (buyers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{state_path}/buyers"))


def merge_daily_buyer_state(spark: SparkSession, state_path: str, start, end) -> DataFrame:
    """Exact distinct buyers and amounts per bucket (and 'all') for any run of days.

    Bitmaps of the same chunk are OR-ed across days, so a customer seen on
    several days counts once; the line table is not read again.
    """
    rng = day_between("day", start, end)
    amounts = spark.read.parquet(f"{state_path}/amounts").filter(rng)
    buyers = spark.read.parquet(f"{state_path}/buyers").filter(rng)
    per_member_bits = buyers.groupBy("member", "chunk").agg(F.bitmap_or_agg("bits").alias("bits"))
    per_member = (per_member_bits.groupBy("member")
                  .agg(F.sum(F.bitmap_count("bits")).alias("buyers")))
    all_bits = (per_member_bits.groupBy("chunk").agg(F.bitmap_or_agg("bits").alias("bits"))
                .agg(F.sum(F.bitmap_count("bits")).alias("buyers"))
                .withColumn("member", F.lit("all")))
    member_amount = amounts.groupBy("member").agg(F.sum("amount").alias("amount"))
    all_amount = amounts.agg(F.sum("amount").alias("amount"), F.count("*").alias("_n")) \
        .filter("_n > 0").drop("_n").withColumn("member", F.lit("all"))
    by_member = member_amount.join(per_member, "member", "full")
    total = all_amount.join(all_bits, "member", "left")
    return (by_member.unionByName(total)
            .select("member",
                    F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                    money("amount").alias("amount")))


def distinct_buyers_rollup(lines: DataFrame, start="2025-06-01", end="2025-06-30",
                           state_path: str | None = None) -> DataFrame:
    """Build the daily states for the range, then merge them into the rollup."""
    spark = lines.sparkSession
    state_path = state_path or work_path(spark, "daily_buyer_state")
    build_daily_buyer_state(lines, start, end, state_path)
    return merge_daily_buyer_state(spark, state_path, start, end)


# ------------------------------------------------------------------------ grids, scans

SOURCE_GROUPS = {"all": None, "own": [1], "outside": [2, 3, 4]}
OWN_PLATFORM_BUCKETS = ["pc", "app", "mini", "mobile_web", "other"]


def filter_grid(spark: SparkSession) -> DataFrame:
    """Valid (stage, source group, platform bucket) combinations.

    Outside marketplaces have no platform breakdown; the whole site has every
    bucket including 'outside'.
    """
    combos = []
    for stage in ("created", "paid", "shipped"):
        for group, buckets in (("all", ["all", *OWN_PLATFORM_BUCKETS, "outside"]),
                               ("own", ["all", *OWN_PLATFORM_BUCKETS]),
                               ("outside", ["all"])):
            combos += [(stage, group, b) for b in buckets]
    return spark.createDataFrame(combos, "stage string, source_group string, platform_bucket string")


def expand_filter_grid(lines: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Paid-sales style amount for every valid filter combination on a day (0 when none).

    The facts are reduced to one row per stage, source and platform bucket
    first; the grid join then touches only those few rows.
    """
    d = as_date(day)
    rows = distinct_rows(lines.filter(F.col("stage").isin("created", "paid", "shipped")
                                      & not_return() & (F.col("day") == F.lit(d))))
    facts = (rows.withColumn("bucket", platform_bucket())
             .groupBy("stage", "source", "bucket").agg(F.sum("sale_amount").alias("amount")))
    grid = filter_grid(lines.sparkSession)
    g, f = grid.alias("g"), facts.alias("f")
    in_group = (F.col("g.source_group") == "all") \
        | ((F.col("g.source_group") == "own") & (F.col("f.source") == 1)) \
        | ((F.col("g.source_group") == "outside") & F.col("f.source").isin(2, 3, 4))
    in_bucket = (F.col("g.platform_bucket") == "all") | (F.col("g.platform_bucket") == F.col("f.bucket"))
    joined = g.join(F.broadcast(f), (F.col("g.stage") == F.col("f.stage")) & in_group & in_bucket, "left")
    return (joined.groupBy("g.stage", "g.source_group", "g.platform_bucket")
            .agg(money(F.coalesce(F.sum("f.amount"), F.lit(0))).alias("amount")))


def scan_suspicious_metrics(lines: DataFrame, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Days and division buckets whose paid sales are missing or zero over a range."""
    spark = lines.sparkSession
    rows = distinct_rows(lines.filter(sales_of("paid") & day_between("day", start, end)))
    agg = (rows.withColumn("member", division_bucket("division_id"))
           .groupBy("day", "member")
           .agg(F.sum("sale_amount").alias("amount"), F.countDistinct("order_id").alias("orders")))
    grid = date_spine(spark, start, end).select(
        "day", F.explode(F.array(*[F.lit(m) for m in DIVISION_MEMBERS])).alias("member"))
    joined = grid.join(agg, ["day", "member"], "left")
    flag = (F.when(F.col("orders").isNull() | F.col("amount").isNull(), F.lit("missing"))
            .when((F.col("amount") == 0) | (F.col("orders") == 0), F.lit("zero")))
    return joined.select("day", "member", flag.alias("flag")).filter(F.col("flag").isNotNull())


def daily_supplier_sales(lines: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Per-supplier lines, units and amount of paid sale rows on one day."""
    d = as_date(day)
    rows = distinct_rows(lines.filter(sales_of("paid") & (F.col("day") == F.lit(d))))
    return (rows.groupBy("day", "supplier_id")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                 money(F.sum("sale_amount")).alias("amount")))


def load_daily_sales_partition(lines: DataFrame, target: str, day=DEFAULT_DAY) -> DataFrame:
    """Write one day's supplier totals as the ``day`` partition of ``target``.

    Dynamic partition overwrite replaces only that day's folder, so a rerun for
    the same day gives the same table and other days are untouched.
    """
    d = as_date(day)
    out = daily_supplier_sales(lines, d)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))
    spark = lines.sparkSession
    return (spark.read.schema(out.schema).parquet(target).filter(F.col("day") == F.lit(d))
            .select(*out.columns))


def splice_history(lines: DataFrame, cutover="2025-01-01") -> DataFrame:
    """Daily supplier amounts: paid rows before the cutover, shipped rows from it."""
    c = as_date(cutover)
    old = lines.filter(sales_of("paid") & (F.col("day") < F.lit(c)))
    new = lines.filter(sales_of("shipped") & (F.col("day") >= F.lit(c)))
    # Stages differ between the two sides, so deduplicating the union equals
    # deduplicating each side.
    rows = distinct_rows(old.unionByName(new)).withColumn(
        "_from", F.when(F.col("stage") == "paid", F.lit("paid")).otherwise(F.lit("shipped")))
    return (rows.groupBy("day", "supplier_id", "_from")
            .agg(money(F.sum("sale_amount")).alias("amount"))
            .select("day", "supplier_id", "amount", F.col("_from").alias("source")))


# ------------------------------------------------------------------------------- jobs

def sales_overview_job(spark, data_dir, stage="paid", day=DEFAULT_DAY):
    return sales_overview(_lines(spark, data_dir), stage, day)


def sales_by_division_job(spark, data_dir, stage="paid", day=DEFAULT_DAY):
    return sales_by_division(_lines(spark, data_dir), stage, day)


def sales_by_platform_job(spark, data_dir, stage="paid", day=DEFAULT_DAY):
    return sales_by_platform(_lines(spark, data_dir), stage, day)


def sales_trend_job(spark, data_dir, stage="paid", day=DEFAULT_DAY):
    return sales_trend(_lines(spark, data_dir), stage, day)


def cancel_rate_job(spark, data_dir, day=DEFAULT_DAY):
    return cancel_rate(_lines(spark, data_dir), day)


def order_frequency_stats_job(spark, data_dir, month="2025-06"):
    return order_frequency_stats(_lines(spark, data_dir), month)


def distinct_buyers_rollup_job(spark, data_dir, start="2025-06-01", end="2025-06-30"):
    return distinct_buyers_rollup(_lines(spark, data_dir), start, end)


def expand_filter_grid_job(spark, data_dir, day=DEFAULT_DAY):
    return expand_filter_grid(_lines(spark, data_dir), day)


def scan_suspicious_metrics_job(spark, data_dir, start="2025-01-01", end="2025-12-31"):
    return scan_suspicious_metrics(_lines(spark, data_dir), start, end)


def load_daily_sales_partition_job(spark, data_dir, day=DEFAULT_DAY):
    return load_daily_sales_partition(_lines(spark, data_dir), work_path(spark, "daily_supplier_sales"), day)


def splice_history_job(spark, data_dir, cutover="2025-01-01"):
    return splice_history(_lines(spark, data_dir), cutover)


# --------------------------------------------------------------------- cross-check SQL
# DuckDB statements over the tables registered as views under their own names;
# tests compare each report with them.

from ..functions.sqltext import (DIVISION_BUCKET_SQL, PLATFORM_BUCKET_SQL, sql_compare_days, sql_date, sql_pct,
                                 sql_ratio)


def _sql_days(day):
    return {k: v for k, v in comparison_days(day).items()}


def sales_overview_sql(stage="paid", day=DEFAULT_DAY) -> str:
    days = _sql_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    cols = ["CAST(sum(sale_amount) AS DOUBLE) AS amount",
            "CAST(count(DISTINCT order_id) AS DOUBLE) AS orders",
            "CAST(count(DISTINCT parcel_id) AS DOUBLE) AS parcels",
            "CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers",
            f"{sql_ratio('sum(sale_amount)', 'count(DISTINCT order_id)', 2)} AS amount_per_order",
            f"{sql_ratio('sum(sale_amount)', 'count(DISTINCT customer_id)', 2)} AS amount_per_customer"]
    metrics = ["amount", "orders", "parcels", "customers", "amount_per_order", "amount_per_customer"]
    if stage in ("paid", "shipped"):
        cols += ["CAST(sum(cash_paid) AS DOUBLE) AS cash_paid", "CAST(sum(net_sales) AS DOUBLE) AS net_sales"]
        metrics += ["cash_paid", "net_sales"]
    if stage == "shipped":
        cols += ["CAST(sum(gross_profit) AS DOUBLE) AS gross_profit",
                 f"{sql_ratio('sum(gross_profit)', 'sum(net_sales)', 4)} AS margin"]
        metrics += ["gross_profit", "margin"]
    per_day = (f"SELECT day, {', '.join(cols)} "
               f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = '{stage}' AND NOT is_return "
               f"AND day IN ({in_days})) GROUP BY day")
    return sql_compare_days(per_day, [], metrics, days)


def sales_by_division_sql(stage="paid", day=DEFAULT_DAY) -> str:
    days = _sql_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    per_day = (f"SELECT {DIVISION_BUCKET_SQL} AS member, day, CAST(sum(sale_amount) AS DOUBLE) AS amount, "
               f"CAST(count(DISTINCT order_id) AS DOUBLE) AS orders, "
               f"CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers, "
               f"{sql_ratio('sum(sale_amount)', 'count(DISTINCT order_id)', 2)} AS amount_per_order "
               f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = '{stage}' AND NOT is_return "
               f"AND day IN ({in_days})) GROUP BY 1, 2")
    return sql_compare_days(per_day, ["member"], ["amount", "orders", "customers", "amount_per_order"], days)


def sales_by_platform_sql(stage="paid", day=DEFAULT_DAY) -> str:
    days = _sql_days(day)
    in_days = ", ".join(sql_date(d) for d in days.values())
    per_day = (f"SELECT {PLATFORM_BUCKET_SQL} AS member, day, CAST(sum(sale_amount) AS DOUBLE) AS amount, "
               f"CAST(count(DISTINCT order_id) AS DOUBLE) AS orders "
               f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = '{stage}' AND NOT is_return "
               f"AND day IN ({in_days})) GROUP BY 1, 2")
    return sql_compare_days(per_day, ["member"], ["amount", "orders"], days)


def sales_trend_sql(stage="paid", day=DEFAULT_DAY) -> str:
    end = as_date(day)
    start = end - dt.timedelta(days=6)
    return (f"SELECT CAST(s.d AS DATE) AS day, coalesce(a.amount, 0) AS amount, coalesce(a.orders, 0) AS orders "
            f"FROM range({sql_date(start)}, {sql_date(end + dt.timedelta(days=1))}, INTERVAL 1 DAY) AS s(d) "
            f"LEFT JOIN (SELECT day, sum(sale_amount) AS amount, count(DISTINCT order_id) AS orders "
            f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = '{stage}' AND NOT is_return) GROUP BY day) a "
            f"ON a.day = CAST(s.d AS DATE)")


def cancel_rate_sql(day=DEFAULT_DAY) -> str:
    end = as_date(day)
    start = end - dt.timedelta(days=6)
    return (f"SELECT day, member, cancelled, paid, {sql_ratio('cancelled', 'paid', 2, 100)} AS rate FROM ("
            f"SELECT day, {DIVISION_BUCKET_SQL} AS member, "
            f"count(DISTINCT CASE WHEN stage = 'cancelled' THEN order_id END) AS cancelled, "
            f"count(DISTINCT CASE WHEN stage = 'paid' AND NOT is_return THEN order_id END) AS paid "
            f"FROM order_lines WHERE day BETWEEN {sql_date(start)} AND {sql_date(end)} GROUP BY 1, 2) "
            f"WHERE cancelled > 0 AND paid > 0")


def order_frequency_stats_sql(month="2025-06") -> str:
    start, end = month_bounds(month)
    return (f"SELECT count(*) AS customers, max(n) AS max_orders, min(n) AS min_orders, "
            f"{sql_ratio('sum(n)', 'count(*)', 2)} AS mean_orders, "
            f"list_sort(list(n))[CAST(count(*) // 2 AS BIGINT) + 1] AS median_orders "
            f"FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM order_lines "
            f"WHERE stage = 'paid' AND NOT is_return AND product_type IS DISTINCT FROM 98 "
            f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)} GROUP BY customer_id) HAVING count(*) > 0")


def distinct_buyers_rollup_sql(start="2025-06-01", end="2025-06-30") -> str:
    base = (f"SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return "
            f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)}")
    return (f"SELECT {DIVISION_BUCKET_SQL} AS member, count(DISTINCT customer_id) AS buyers, "
            f"sum(sale_amount) AS amount FROM ({base}) GROUP BY 1 "
            f"UNION ALL SELECT 'all', count(DISTINCT customer_id), sum(sale_amount) FROM ({base}) "
            f"HAVING count(*) > 0")


def expand_filter_grid_sql(day=DEFAULT_DAY) -> str:
    grid = []
    for stage in ("created", "paid", "shipped"):
        for group, buckets in (("all", ["all", *OWN_PLATFORM_BUCKETS, "outside"]),
                               ("own", ["all", *OWN_PLATFORM_BUCKETS]), ("outside", ["all"])):
            grid += [f"('{stage}', '{group}', '{b}')" for b in buckets]
    return (f"WITH g(stage, source_group, platform_bucket) AS (VALUES {', '.join(grid)}), "
            f"f AS (SELECT *, {PLATFORM_BUCKET_SQL} AS bucket FROM (SELECT DISTINCT * FROM order_lines "
            f"WHERE NOT is_return AND day = {sql_date(day)})) "
            f"SELECT g.stage, g.source_group, g.platform_bucket, coalesce(sum(f.sale_amount), 0) AS amount "
            f"FROM g LEFT JOIN f ON f.stage = g.stage "
            f"AND (g.source_group = 'all' OR (g.source_group = 'own' AND f.source = 1) "
            f"OR (g.source_group = 'outside' AND f.source IN (2, 3, 4))) "
            f"AND (g.platform_bucket = 'all' OR g.platform_bucket = f.bucket) GROUP BY 1, 2, 3")


def scan_suspicious_metrics_sql(start="2025-01-01", end="2025-12-31") -> str:
    members = ", ".join(f"('{m}')" for m in DIVISION_MEMBERS)
    return (f"WITH d AS (SELECT CAST(r AS DATE) AS day FROM range({sql_date(start)}, "
            f"{sql_date(as_date(end) + dt.timedelta(days=1))}, INTERVAL 1 DAY) t(r)), "
            f"b(member) AS (VALUES {members}), "
            f"a AS (SELECT day, {DIVISION_BUCKET_SQL} AS member, sum(sale_amount) AS amount, "
            f"count(DISTINCT order_id) AS orders FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' "
            f"AND NOT is_return) GROUP BY 1, 2) "
            f"SELECT d.day, b.member, CASE WHEN a.orders IS NULL OR a.amount IS NULL THEN 'missing' "
            f"ELSE 'zero' END AS flag FROM d, b LEFT JOIN a ON a.day = d.day AND a.member = b.member "
            f"WHERE a.orders IS NULL OR a.amount IS NULL OR a.amount = 0 OR a.orders = 0")


def daily_supplier_sales_sql(day=DEFAULT_DAY) -> str:
    return (f"SELECT day, supplier_id, count(*) AS lines, sum(quantity) AS units, sum(sale_amount) AS amount "
            f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return "
            f"AND day = {sql_date(day)}) GROUP BY day, supplier_id")


def splice_history_sql(cutover="2025-01-01") -> str:
    c = sql_date(cutover)
    return (f"SELECT day, supplier_id, sum(sale_amount) AS amount, part AS source FROM ("
            f"SELECT *, 'paid' AS part FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' "
            f"AND NOT is_return AND day < {c}) "
            f"UNION ALL SELECT *, 'shipped' FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'shipped' "
            f"AND NOT is_return AND day >= {c})) GROUP BY day, supplier_id, part")


SALES_OVERVIEW_SQL = sales_overview_sql()
SALES_BY_DIVISION_SQL = sales_by_division_sql()
SALES_BY_PLATFORM_SQL = sales_by_platform_sql()
SALES_TREND_SQL = sales_trend_sql()
CANCEL_RATE_SQL = cancel_rate_sql()
ORDER_FREQUENCY_STATS_SQL = order_frequency_stats_sql()
DISTINCT_BUYERS_ROLLUP_SQL = distinct_buyers_rollup_sql()
EXPAND_FILTER_GRID_SQL = expand_filter_grid_sql()
SCAN_SUSPICIOUS_METRICS_SQL = scan_suspicious_metrics_sql()
DAILY_SUPPLIER_SALES_SQL = daily_supplier_sales_sql()
SPLICE_HISTORY_SQL = splice_history_sql()


# ------------------------------------------------------------------------ drill-down

def sales_drill(lines: DataFrame, stage: str = "paid", day=DEFAULT_DAY, view: str = "division",
                grain: str = "day", category_groups: DataFrame | None = None) -> DataFrame:
    """One sales metric set seen as a trend or broken down by division bucket, platform
    bucket, new against returning customers or category group (``category_groups``, a
    mapping as taken by :func:`bucket_category_group`), with changes for the period grain.

    view 'trend' gives amount and orders per bucket of the trend range (hours, 7
    days, 7 weeks, months or quarters of the year); the other views compare the
    current period of ``grain`` with its bases per member.
    """
    rows = lines.filter(sales_of(stage))
    measures = {"amount": F.sum("sale_amount"), "orders": F.countDistinct("order_id"),
                "customers": F.countDistinct("customer_id")}
    if view == "trend":
        out = trend(distinct_rows(rows), measures, day, grain)
        return out.select("bucket", money("amount").alias("amount"), "orders", "customers")
    per = comparison_periods(day, grain)
    lo = min(s for s, _ in per.values())
    hi = max(e for _, e in per.values())
    rows = distinct_rows(rows.filter(day_between("day", lo, hi)))
    if view == "division":
        rows = rows.withColumn("member", division_bucket("division_id"))
    elif view == "platform":
        rows = rows.withColumn("member", platform_bucket())
    elif view == "new_returning":
        first = (lines.filter(sales_of(stage) & (F.col("day") <= F.lit(hi)))
                 .groupBy("customer_id").agg(F.min("day").alias("_first")))
        rows = rows.join(first, "customer_id", "left").withColumn(
            "member", F.when(F.col("_first") == F.col("day"), F.lit("new")).otherwise(F.lit("returning")))
    elif view == "category_group":
        from ..operators.relational import bucket_category_group
        rows = bucket_category_group(rows, category_groups, name="member")
    else:
        raise ValueError(f"unknown view {view!r}")
    derived = {"amount_per_order": ratio_decimal("amount", "orders", 2)}
    return compare_periods(rows, measures, per, keys=["member"], derived=derived)


def sales_drill_job(spark, data_dir, stage="paid", day=DEFAULT_DAY, view="category_group", grain="month"):
    """Month-to-date paid sales per category group (each level-3 category grouped under
    its top-level category), against the same days of the prior month and of the month
    a year before."""
    from ..operators.relational import category_groups_by_top_level
    groups = category_groups_by_top_level(read_table(spark, data_dir, "categories"))
    return sales_drill(_lines(spark, data_dir), stage, day, view, grain, groups)


def new_customer_sales(lines: DataFrame) -> DataFrame:
    """Buyers and sales of first-time and all customers per stage and period, for days, weeks
    (from Monday), months and quarters.

    A customer is new to a stage in the period that holds the earliest day in that
    stage.  Rows are reduced to one per stage, customer and day first, so a very large
    account is no larger than the calendar.
    """
    days = (distinct_rows(lines.filter(F.col("stage").isin("created", "paid", "shipped") & ~F.col("is_return")),
                          ["stage", "customer_id", "day", "sale_amount"])
            .groupBy("stage", "customer_id", "day").agg(F.sum("sale_amount").alias("amount")))
    firsts = (lines.filter(F.col("stage").isin("created", "paid", "shipped") & ~F.col("is_return"))
              .groupBy("stage", "customer_id").agg(F.min("day").alias("first_day")))

    def start(grain: str, day: str):
        return F.trunc(day, grain) if grain != "day" else F.col(day)

    periods = F.array(*[F.struct(F.lit(g).alias("grain"), start(g, "day").alias("period_start"),
                                 (start(g, "day") == start(g, "first_day")).alias("is_new")) for g in ("day", "week", "month", "quarter")])
    per_customer = (days.join(firsts, ["stage", "customer_id"]).select("stage", "customer_id", "amount", F.inline(periods))
                    .groupBy("stage", "grain", "period_start", "customer_id", "is_new").agg(F.sum("amount").alias("amount")))
    return per_customer.groupBy("stage", "grain", "period_start").agg(
        F.count("*").alias("buyers"), F.count_if("is_new").alias("new_buyers"), money(F.sum("amount")).alias("amount"),
        money(F.coalesce(F.sum(F.when(F.col("is_new"), F.col("amount"))), F.lit(0))).alias("new_amount"))


def new_customer_sales_job(spark, data_dir):
    return new_customer_sales(read_table(spark, data_dir, "order_lines"))


NEW_CUSTOMER_SALES_SQL = """
WITH f AS (SELECT DISTINCT * FROM order_lines WHERE stage IN ('created', 'paid', 'shipped') AND NOT is_return),
     d AS (SELECT *, min(day) OVER (PARTITION BY stage, customer_id) AS first_day FROM f),
     g AS (SELECT stage, grain, CAST(date_trunc(grain, day) AS DATE) AS period_start, customer_id, sale_amount,
                  date_trunc(grain, day) = date_trunc(grain, first_day) AS is_new
           FROM d, (VALUES ('day'), ('week'), ('month'), ('quarter')) AS t(grain))
SELECT stage, grain, period_start, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_buyers, sum(sale_amount) AS amount,
       coalesce(sum(sale_amount) FILTER (WHERE is_new), 0) AS new_amount
FROM g GROUP BY ALL"""


# ------------------------------------------------------------------ filtered report

def filtered_sales_report(lines: DataFrame, stage: str = "paid", day="2025-06-20", source=1, family: str = "app",
                          division: str = "books", shop_type=1, exclusions=("all",)) -> DataFrame:
    """Month-to-date amount, orders, customers and amount per order under a dashboard
    request's filters, with changes against as many days of the prior month and of the month a
    year before.

    'all' lifts a filter; source 'all' means every known source on any platform.  An order
    with an unknown construction, bulk or risk flag is left out with those exclusions.
    """
    periods = comparison_periods(day, "month")
    wanted = (filter_platform(source, family) & filter_division(division) & filter_shop_type(shop_type)
              & filter_exclusions(exclusions, unknown=False))
    in_periods = reduce(lambda a, b: a | b, [day_between("day", start, end) for start, end in periods.values()])
    rows = distinct_rows(lines.filter(sales_of(stage) & in_periods & wanted),
                         ["day", "order_id", "customer_id", "sale_amount"])
    measures = {"amount": F.sum("sale_amount"), "orders": F.countDistinct("order_id"),
                "customers": F.countDistinct("customer_id")}
    return compare_periods(rows, measures, periods, derived={"amount_per_order": ratio_decimal("amount", "orders", 2)})


def filtered_sales_report_job(spark, data_dir):
    return filtered_sales_report(_lines(spark, data_dir))


FILTERED_SALES_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return AND source = 1
           AND platform IN (1, 2) AND division_id IN (5, 12) AND shop_type = 1
           AND NOT is_construction AND NOT is_bulk AND NOT is_risky AND coalesce(order_type NOT IN (28, 29, 30), true)),
     p(role, a, b) AS (VALUES ('cur', DATE '2025-06-01', DATE '2025-06-20'), ('prev', DATE '2025-05-01', DATE '2025-05-20'),
                              ('year', DATE '2024-06-01', DATE '2024-06-20')),
     m AS (SELECT role, sum(sale_amount) AS amount, count(DISTINCT order_id) AS orders,
                  count(DISTINCT customer_id) AS customers FROM f JOIN p ON day BETWEEN a AND b GROUP BY 1),
     v AS (SELECT role, unnest(['amount', 'orders', 'customers', 'amount_per_order']) AS metric,
                  unnest([CAST(amount AS DOUBLE), orders, customers, {sql_ratio("amount", "orders", 2)}]) AS value FROM m)
SELECT c.metric, c.value, {sql_pct("c.value", "p.value")} AS prev_pct, {sql_pct("c.value", "y.value")} AS year_pct
FROM v c LEFT JOIN v p ON p.metric = c.metric AND p.role = 'prev' LEFT JOIN v y ON y.metric = c.metric AND y.role = 'year'
WHERE c.role = 'cur'"""
