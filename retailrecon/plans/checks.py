"""Reconciliation jobs: created against paid lines, daily supplier amounts, ranked
product lists, published search counts, copied supplier ids, a summary of all
checks and the append-only check log.

Each check compares whole tables through one keyed join; nothing is sampled.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_between
from ..functions.numbers import money
from ..operators.diff import diff_documents, diff_exact, diff_ranked_lists, diff_tolerant, ranked_lists
from ..session import work_path
from ..tables import distinct_rows, read_table
from .common import not_return, sales_of, stage_is
from .search import SEARCH, with_word


def created_vs_paid_lines(lines: DataFrame) -> DataFrame:
    """Quantity and sale amount of each created line against its paid sale rows (sums
    per line on both sides)."""
    def side(cond):
        return (distinct_rows(lines.filter(cond)).groupBy("line_id")
                .agg(F.sum("quantity").alias("quantity"), money(F.sum("sale_amount")).alias("sale_amount")))

    return diff_exact(side(stage_is("created")), side(sales_of("paid")), ["line_id"], ["quantity", "sale_amount"])


def _daily_supplier_amounts(lines: DataFrame, cond) -> DataFrame:
    return (distinct_rows(lines.filter(cond)).groupBy("day", "supplier_id")
            .agg(money(F.sum("sale_amount")).alias("amount")))


def created_vs_paid_tolerant(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Daily created against paid amounts per supplier, both ways, within ``tolerance``."""
    e = _daily_supplier_amounts(lines, stage_is("created"))
    a = _daily_supplier_amounts(lines, sales_of("paid"))
    return diff_tolerant(e, a, ["day", "supplier_id"], "amount", tolerance).select(
        "day", "supplier_id", "status", money("expected").alias("expected"), money("actual").alias("actual"))


def top_products_by_category(lines: DataFrame, stage: str, n: int = 10) -> DataFrame:
    rows = distinct_rows(lines.filter(stage_is(stage) & not_return() & F.col("category_path").isNotNull()))
    units = rows.groupBy("category_path", "product_id").agg(F.sum("quantity").alias("units"))
    return ranked_lists(units, "category_path", "product_id", "units", n)


def created_vs_paid_top_lists(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per-category top-``n`` product lists by created units against those by paid units."""
    return diff_ranked_lists(top_products_by_category(lines, "created", n),
                             top_products_by_category(lines, "paid", n), "category_path", "product_id")


def reconcile_snapshot_counts(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Published running search counts against counts recomputed from the log.

    The log is reduced to searches per day, hour and word (at most 24 rows per
    day and word) and each snapshot row sums the hours up to its own.
    """
    from ..functions.text import normalize_word
    # Each snapshot row is compared on its own, even where two published words
    # normalise to the same word; the row id keeps them apart.
    snaps = (snapshots.select(F.monotonically_increasing_id().alias("_row"), "day", "hour",
                              normalize_word("word").alias("word"), "search_pv")
             .filter(F.col("word").isNotNull()))
    hourly = (with_word(events, [SEARCH])
              .groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("h"), "word")
              .agg(F.count("*").alias("n")))
    # At most 24 log hours meet each snapshot row; a row whose log hours all come
    # later (or that has none) sums to null: no expected count.
    j = snaps.join(hourly, ["day", "word"], "left")
    per = j.groupBy("_row", "day", "hour", "word", "search_pv").agg(
        F.sum(F.when(F.col("h") <= F.col("hour"), F.col("n"))).alias("expected"))
    status = (F.when(F.col("expected").isNull(), F.lit("missing_in_expected"))
              .when(F.col("expected") != F.col("search_pv"), F.lit("mismatch")))
    return (per.select("day", "hour", "word", status.alias("status"),
                       F.col("expected").cast("bigint").alias("expected"),
                       F.col("search_pv").cast("bigint").alias("actual"))
            .filter(F.col("status").isNotNull()))


def _line_products(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "product_id", F.col("supplier_id").alias("line_supplier")).distinct()


def reconcile_enrichment(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Supplier ids copied onto order lines against the product master.

    Mismatching (line, product, supplier) rows are listed; lines whose product
    is unknown are counted in one extra row.
    """
    master = products.select("product_id", F.col("supplier_id").alias("master_supplier"), F.lit(True).alias("_k"))
    j = _line_products(lines).join(master, "product_id", "left")
    mism = (j.filter(F.col("_k") & ~F.col("line_supplier").eqNullSafe(F.col("master_supplier")))
            .select("line_id", "product_id", "line_supplier", "master_supplier", F.lit("mismatch").alias("status"),
                    F.lit(None).cast("bigint").alias("missing_product")))
    unknown = j.agg(F.count_if(F.col("_k").isNull()).alias("missing_product")).select(
        F.lit(None).cast("string").alias("line_id"), F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("string").alias("line_supplier"), F.lit(None).cast("string").alias("master_supplier"),
        F.lit("missing_product").alias("status"), "missing_product")
    return mism.unionByName(unknown)


def reconcile_summary(lines: DataFrame, snapshots: DataFrame, events: DataFrame, products: DataFrame) -> DataFrame:
    """Keys compared, passed and failed for each reconciliation check."""
    rows = []
    created_keys = lines.filter(stage_is("created")).select("line_id").distinct()
    d1 = created_vs_paid_lines(lines).select("line_id").distinct()
    rows.append(("created_vs_paid_lines", created_keys, d1))
    both = (lines.filter(stage_is("created") | sales_of("paid")).select("day", "supplier_id").distinct())
    d2 = created_vs_paid_tolerant(lines).select("day", "supplier_id").distinct()
    rows.append(("created_vs_paid_tolerant", both, d2))
    from ..functions.text import normalize_word
    snap_keys = (snapshots.select("day", "hour", normalize_word("word").alias("word"))
                 .filter(F.col("word").isNotNull()).distinct())
    d3 = reconcile_snapshot_counts(snapshots, events).select("day", "hour", "word").distinct()
    rows.append(("reconcile_snapshot_counts", snap_keys, d3))
    known = _line_products(lines).join(products.select("product_id"), "product_id", "left_semi")
    d4 = reconcile_enrichment(lines, products).filter(F.col("status") == "mismatch") \
        .select("line_id", "product_id", "line_supplier").distinct()
    rows.append(("reconcile_enrichment", known, d4))
    out = None
    for name, total, failed in rows:
        t = total.agg(F.count("*").alias("total")).withColumn("check_name", F.lit(name))
        f = failed.agg(F.count("*").alias("failed")).withColumn("check_name", F.lit(name))
        r = t.join(f, "check_name").select("check_name", "total",
                                            (F.col("total") - F.col("failed")).alias("passed"), "failed")
        out = r if out is None else out.unionByName(r)
    return out


def check_log(lines: DataFrame, log_path: str) -> DataFrame:
    """Run the created-against-paid line check and append its verdict and differences.

    The differences are written first (with the run id) and counted from the
    written table, so the check is computed once.  Returns this run's verdict row.
    """
    spark = lines.sparkSession
    run_id = uuid.uuid4().hex
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    diffs = created_vs_paid_lines(lines)
    (diffs.withColumn("run_id", F.lit(run_id)).withColumn("check_name", F.lit("created_vs_paid_lines"))
     .write.mode("append").parquet(f"{log_path}/differences"))
    written = spark.read.parquet(f"{log_path}/differences").filter(F.col("run_id") == run_id)
    compared = (lines.filter(stage_is("created")).select("line_id").distinct()
                .agg(F.count("*").alias("rows_compared")).withColumn("_k", F.lit(1)))
    failed = (written.select("line_id").distinct().agg(F.count("*").alias("rows_failed"))
              .withColumn("_k", F.lit(1)))
    verdict = (compared.join(failed, "_k")
               .select(F.lit("created_vs_paid_lines").alias("check_name"), "rows_compared", "rows_failed",
                       (F.col("rows_failed") == 0).alias("passed"), F.lit(run_id).alias("run_id"),
                       F.lit(at).alias("checked_at")))
    verdict.write.mode("append").parquet(f"{log_path}/verdicts")
    return (spark.read.parquet(f"{log_path}/verdicts").filter(F.col("run_id") == run_id)
            .select("check_name", "rows_compared", "rows_failed", "passed"))


# ------------------------------------------------------------------------------- jobs

def created_vs_paid_lines_job(spark, data_dir):
    return created_vs_paid_lines(read_table(spark, data_dir, "order_lines"))


def created_vs_paid_tolerant_job(spark, data_dir):
    return created_vs_paid_tolerant(read_table(spark, data_dir, "order_lines"))


def diff_ranked_lists_job(spark, data_dir):
    return created_vs_paid_top_lists(read_table(spark, data_dir, "order_lines"))


def reconcile_snapshot_counts_job(spark, data_dir):
    return reconcile_snapshot_counts(read_table(spark, data_dir, "search_snapshots"),
                                     read_table(spark, data_dir, "search_events"))


def reconcile_enrichment_job(spark, data_dir):
    return reconcile_enrichment(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products"))


def reconcile_summary_job(spark, data_dir):
    return reconcile_summary(read_table(spark, data_dir, "order_lines"),
                             read_table(spark, data_dir, "search_snapshots"),
                             read_table(spark, data_dir, "search_events"), read_table(spark, data_dir, "products"))


def check_log_job(spark, data_dir):
    return check_log(read_table(spark, data_dir, "order_lines"), work_path(spark, "check_log"))


# --------------------------------------------------------------------- cross-check SQL



CREATED_VS_PAID_LINES_SQL = (
    "WITH e AS (SELECT line_id, sum(quantity) AS quantity, sum(sale_amount) AS sale_amount FROM "
    "(SELECT DISTINCT * FROM order_lines WHERE stage = 'created') GROUP BY 1), "
    "a AS (SELECT line_id, sum(quantity) AS quantity, sum(sale_amount) AS sale_amount FROM "
    "(SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return) GROUP BY 1) "
    "SELECT e.line_id, NULL::VARCHAR AS field, 'missing_in_actual' AS status, NULL::VARCHAR AS expected, "
    "NULL::VARCHAR AS actual FROM e WHERE e.line_id NOT IN (SELECT line_id FROM a WHERE line_id IS NOT NULL) "
    "UNION ALL SELECT e.line_id, 'quantity', 'mismatch', CAST(e.quantity AS VARCHAR), CAST(a.quantity AS VARCHAR) "
    "FROM e JOIN a ON a.line_id IS NOT DISTINCT FROM e.line_id WHERE e.quantity IS DISTINCT FROM a.quantity "
    "UNION ALL SELECT e.line_id, 'sale_amount', 'mismatch', CAST(e.sale_amount AS VARCHAR), "
    "CAST(a.sale_amount AS VARCHAR) FROM e JOIN a ON a.line_id IS NOT DISTINCT FROM e.line_id "
    "WHERE e.sale_amount IS DISTINCT FROM a.sale_amount")

CREATED_VS_PAID_TOLERANT_SQL = (
    "WITH e AS (SELECT day, supplier_id, sum(sale_amount) AS v FROM (SELECT DISTINCT * FROM order_lines "
    "WHERE stage = 'created') GROUP BY 1, 2), a AS (SELECT day, supplier_id, sum(sale_amount) AS v FROM "
    "(SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return) GROUP BY 1, 2), "
    "j AS (SELECT coalesce(e.day, a.day) AS day, CASE WHEN e.day IS NULL THEN a.supplier_id ELSE e.supplier_id END "
    "AS supplier_id, e.day IS NOT NULL AS he, a.day IS NOT NULL AS ha, e.v AS ev, a.v AS av FROM e FULL JOIN a "
    "ON a.day = e.day AND a.supplier_id IS NOT DISTINCT FROM e.supplier_id) "
    "SELECT day, supplier_id, s AS status, ev AS expected, av AS actual FROM (SELECT *, CASE "
    "WHEN NOT ha THEN 'missing_in_actual' WHEN NOT he THEN 'missing_in_expected' "
    "WHEN ev IS NULL AND av IS NULL THEN NULL WHEN ev IS NULL OR av IS NULL THEN 'type_mismatch' "
    "WHEN abs(ev - av) > 0.5 THEN 'mismatch' END AS s FROM j) WHERE s IS NOT NULL")

_TOP10 = ("SELECT category_path, product_id, CAST(row_number() OVER (PARTITION BY category_path ORDER BY u DESC, "
          "product_id) AS INTEGER) AS position FROM (SELECT category_path, product_id, sum(quantity) AS u FROM "
          "(SELECT DISTINCT * FROM order_lines WHERE stage = '{stage}' AND NOT is_return AND category_path IS NOT NULL) "
          "GROUP BY 1, 2) QUALIFY position <= 10")

DIFF_RANKED_LISTS_SQL = (
    f"WITH e AS ({_TOP10.format(stage='created')}), a AS ({_TOP10.format(stage='paid')}), "
    "ne AS (SELECT category_path, count(*) AS n FROM e GROUP BY 1), na AS (SELECT category_path, count(*) AS n "
    "FROM a GROUP BY 1), s AS (SELECT coalesce(ne.category_path, na.category_path) AS category_path, ne.n AS en, "
    "na.n AS an FROM ne FULL JOIN na USING (category_path)) "
    "SELECT category_path, CASE WHEN en IS NULL OR an IS NULL THEN 'missing_list' ELSE 'length' END AS status, "
    "NULL::INTEGER AS position, en AS expected, an AS actual FROM s WHERE en IS NULL OR an IS NULL OR en <> an "
    "UNION ALL SELECT e.category_path, 'mismatch', e.position, e.product_id, a.product_id FROM e JOIN a "
    "USING (category_path, position) JOIN s USING (category_path) WHERE s.en = s.an "
    "AND e.product_id IS DISTINCT FROM a.product_id")

RECONCILE_SNAPSHOT_COUNTS_SQL = (
    "WITH s AS (SELECT day, hour, nfkc_word(word) AS word, search_pv FROM search_snapshots), "
    "h AS (SELECT CAST(ts AS DATE) AS day, hour(ts) AS h, nfkc_word(word) AS word, count(*) AS n FROM search_events "
    "WHERE event_kind = 4311 GROUP BY 1, 2, 3), "
    "x AS (SELECT s.day, s.hour, s.word, s.search_pv, (SELECT sum(n) FROM h WHERE h.day = s.day AND h.word = s.word "
    "AND h.h <= s.hour) AS expected FROM s WHERE s.word IS NOT NULL) "
    "SELECT day, hour, word, CASE WHEN expected IS NULL THEN 'missing_in_expected' ELSE 'mismatch' END AS status, "
    "CAST(expected AS BIGINT) AS expected, search_pv AS actual FROM x "
    "WHERE expected IS NULL OR expected <> search_pv")

RECONCILE_ENRICHMENT_SQL = (
    "WITH l AS (SELECT DISTINCT line_id, product_id, supplier_id AS line_supplier FROM order_lines) "
    "SELECT l.line_id, l.product_id, l.line_supplier, p.supplier_id AS master_supplier, 'mismatch' AS status, "
    "NULL::BIGINT AS missing_product FROM l JOIN products p USING (product_id) "
    "WHERE l.line_supplier IS DISTINCT FROM p.supplier_id "
    "UNION ALL SELECT NULL, NULL, NULL, NULL, 'missing_product', count(*) FROM l "
    "WHERE l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products)")


# ------------------------------------------------------------- repeated keys and nesting

def created_vs_paid_candidates(lines: DataFrame) -> DataFrame:
    """Created lines whose (product, quantity, amount) equals none of the paid sale rows
    with the same line id (a line may have several paid rows)."""
    from ..operators.diff import diff_any_candidate
    cols = ["line_id", "product_id", "quantity", "sale_amount"]
    expected = lines.filter(stage_is("created")).select(*cols).distinct()
    actual = lines.filter(sales_of("paid")).select(*cols)
    return diff_any_candidate(expected, actual, ["line_id"], cols[1:])


def customer_stage_summary(lines: DataFrame, stage: str) -> DataFrame:
    rows = distinct_rows(lines.filter(stage_is(stage) & not_return()))
    return rows.groupBy("customer_id").agg(F.struct(
        F.struct(F.countDistinct("order_id").alias("orders"), F.countDistinct("parcel_id").alias("parcels"))
        .alias("counts"),
        F.struct(money(F.sum("sale_amount")).alias("sale"), money(F.sum("list_amount")).alias("list"))
        .alias("amounts")).alias("summary"))


def created_vs_paid_summaries(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Nested per-customer summaries of created against paid sales, leaf by leaf."""
    from ..operators.diff import diff_nested
    return diff_nested(customer_stage_summary(lines, "created"), customer_stage_summary(lines, "paid"),
                       ["customer_id"], tolerance)


def diff_any_candidate_job(spark, data_dir):
    return created_vs_paid_candidates(read_table(spark, data_dir, "order_lines"))


def diff_nested_job(spark, data_dir):
    return created_vs_paid_summaries(read_table(spark, data_dir, "order_lines"))


def order_documents(lines: DataFrame, stage: str) -> DataFrame:
    """One document per order: a map from each line's id to its product, units and amount in a stage."""
    rows = distinct_rows(lines.filter(sales_of(stage) & F.col("order_id").isNotNull() & F.col("line_id").isNotNull()),
                         ["order_id", "line_id", "product_id", "quantity", "sale_amount"])
    facts = (rows.groupBy("order_id", "line_id")
             .agg(F.min("product_id").alias("product_id"), F.sum("quantity").alias("units"), money(F.sum("sale_amount")).alias("amount")))
    entry = F.struct("line_id", F.struct("product_id", "units", "amount"))
    return facts.groupBy("order_id").agg(F.map_from_entries(F.collect_list(entry)).alias("lines"))


def order_changes(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """What became of each order between its creation and its payment: lines that were added or dropped and
    fields that changed, each with its path; an order never paid has one row without a path."""
    return diff_documents(order_documents(lines, "created"), order_documents(lines, "paid"), ["order_id"], tolerance)


def order_changes_job(spark, data_dir):
    return order_changes(read_table(spark, data_dir, "order_lines"))


# Without the two texts, which the statement can't format in the same way.
ORDER_CHANGES_SQL = """
WITH f AS (SELECT stage, order_id, line_id, min(product_id) AS product_id, sum(quantity) AS units, sum(sale_amount) AS amount
           FROM (SELECT DISTINCT * FROM order_lines WHERE NOT coalesce(is_return, false) AND order_id IS NOT NULL AND line_id IS NOT NULL) GROUP BY ALL),
     v AS (SELECT stage, order_id, 'lines.' || line_id || '.' || p.name AS path, p.v AS v
           FROM (SELECT *, unnest([{'name': 'product_id', 'v': CAST(product_id AS DOUBLE)}, {'name': 'units', 'v': CAST(units AS DOUBLE)},
                                   {'name': 'amount', 'v': CAST(amount AS DOUBLE)}]) AS p FROM f)),
     o AS (SELECT order_id, bool_or(stage = 'created') AS e, bool_or(stage = 'paid') AS a FROM f WHERE stage IN ('created', 'paid') GROUP BY 1),
     j AS (SELECT order_id, path, bool_or(stage = 'created') AS e, bool_or(stage = 'paid') AS a, max(v) FILTER (stage = 'created') AS ev,
                  max(v) FILTER (stage = 'paid') AS av FROM v JOIN (SELECT order_id FROM o WHERE e AND a) USING (order_id)
           WHERE stage IN ('created', 'paid') GROUP BY ALL)
SELECT order_id, path, CASE WHEN NOT a THEN 'missing_in_actual' WHEN NOT e THEN 'missing_in_expected'
                            WHEN (ev IS NULL) <> (av IS NULL) THEN 'type_mismatch' ELSE 'mismatch' END AS status
FROM j WHERE NOT (a AND e) OR (ev IS NULL) <> (av IS NULL) OR abs(ev - av) > 0.5
UNION ALL SELECT order_id, NULL, CASE WHEN e THEN 'missing_in_actual' ELSE 'missing_in_expected' END FROM o WHERE NOT (e AND a)"""


# ------------------------------------------------------------ published report checks

def reconcile_report(recomputed: DataFrame, published: DataFrame, keys: list[str], value: str = "value",
                     tolerance: float = 0.5, renames: dict | None = None) -> DataFrame:
    """Compare a recomputed report with its published copy.

    The published side is aligned first: columns renamed, displayed text such as
    '12.5%' or '--' parsed into numbers (placeholders become null), and both
    values rounded to 2 decimals; then the two-sided tolerant comparison runs.
    """
    from ..functions.text import parse_metric_value
    from ..operators.diff import diff_tolerant
    pub = published
    for old, new in (renames or {}).items():
        pub = pub.withColumnRenamed(old, new)
    pub = pub.select(*keys, parse_metric_value(F.col(value).cast("string"))["number"].alias(value))
    rec = recomputed.select(*keys, F.round(F.col(value).cast("decimal(38,6)"), 2).cast("decimal(38,2)").alias(value))
    return diff_tolerant(rec, pub, keys, value, tolerance)


# ------------------------------------------------------------- source order system

# Marketplace labels.  The warehouse keeps a source code (2, 3, 4 are the outside
# marketplaces); the source order system marks marketplace orders with order type
# 21 and names the marketplace at the start of the order's source text.
MARKETPLACE_BY_SOURCE = [(2, "tmall"), (3, "douyin"), (4, "pinduoduo")]
MARKETPLACE_BY_PREFIX = [("TM", "tmall"), ("抖音", "douyin"), ("拼", "pinduoduo")]
MARKETPLACE_ORDER_TYPE = 21
OWN_LABEL = "own"
REPLICA_KEYS = ["order_id", "parcel_id", "product_id", "customer_id"]
REPLICA_FIELDS = ["label", "ordered_units", "shipped_units", "price"]
CANCELLED_STATUS = -100


def _label_by_source():
    expr = F.lit(OWN_LABEL)
    for code, label in reversed(MARKETPLACE_BY_SOURCE):
        expr = F.when(F.col("source") == code, F.lit(label)).otherwise(expr)
    return expr


def _label_by_order():
    expr = F.lit(OWN_LABEL)
    for prefix, label in reversed(MARKETPLACE_BY_PREFIX):
        expr = F.when((F.col("order_type") == MARKETPLACE_ORDER_TYPE) & F.col("order_source").startswith(prefix),
                      F.lit(label)).otherwise(expr)
    return expr


def warehouse_line_facts(lines: DataFrame, stage: str, start, end) -> DataFrame:
    """Per order, parcel, product and customer with a ``stage`` row in [start, end]: the
    marketplace label, units, units shipped in the window from parcels never cancelled,
    and the summed unit price."""
    clean = distinct_rows(lines.filter(not_return() & day_between("day", start, end)))
    facts = (clean.filter(stage_is(stage)).groupBy(*REPLICA_KEYS)
             .agg(F.min(_label_by_source()).alias("label"), F.sum("quantity").alias("ordered_units"),
                  money(F.sum("unit_price")).alias("price")))
    cancelled = lines.filter(stage_is("cancelled")).select("parcel_id").distinct()
    shipped = (clean.filter(stage_is("shipped")).join(cancelled, "parcel_id", "left_anti")
               .groupBy(*REPLICA_KEYS).agg(F.sum("quantity").alias("shipped_units")))
    return (facts.join(shipped, REPLICA_KEYS, "left")
            .select(*REPLICA_KEYS, "label", "ordered_units",
                    F.coalesce("shipped_units", F.lit(0)).alias("shipped_units"), "price"))


def replica_line_facts(orders: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """The same facts from the source system's parcels (``orders``: parcel_id, order_id,
    customer_id, order_type, order_source, send_date, status) and their items (parcel_id,
    product_id, order_quantity, allot_quantity, bargain_price).  Allotted units count
    only for parcels sent in [start, end] and not cancelled."""
    sent = (F.col("send_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
            & (F.coalesce("status", F.lit(0)) != CANCELLED_STATUS))
    j = items.join(orders, "parcel_id")
    return (j.groupBy(*REPLICA_KEYS)
            .agg(F.min(_label_by_order()).alias("label"), F.sum("order_quantity").alias("ordered_units"),
                 F.sum(F.when(sent, F.coalesce("allot_quantity", F.lit(0))).otherwise(0)).alias("shipped_units"),
                 money(F.sum("bargain_price")).alias("price")))


def reconcile_order_replica(lines: DataFrame, orders: DataFrame, items: DataFrame, start, end,
                            stages=("created", "paid", "shipped")) -> DataFrame:
    """Check label, ordered units, shipped units and price of every warehouse line key of
    each stage in [start, end] against the source order system.  One row per differing
    field, or per key missing from the source system, with the stage."""
    replica = replica_line_facts(orders, items, start, end)
    out = None
    for stage in stages:
        d = diff_exact(warehouse_line_facts(lines, stage, start, end), replica, REPLICA_KEYS, REPLICA_FIELDS)
        d = d.select(F.lit(stage).alias("stage"), *d.columns)
        out = d if out is None else out.unionByName(d)
    return out
