"""Sales metrics for every combination of dashboard filters, judged cell by cell.

Order lines are read once and reduced to the finest cells of a cube; coarser cells are sums
of finer ones.  Orders are counted once per cell: one that lies in a single finest cell on its day adds
up like a sum, and only the few spread over several cells are followed through the cube.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import DIVISION_MEMBERS, PLATFORM_MEMBERS, division_bucket, platform_bucket
from ..functions.dates import as_date, date_spine, day_between
from ..functions.numbers import ratio_decimal
from ..tables import distinct_rows, read_table
from .common import not_return, stage_is

CELL = ["platform", "division", "shop_type", "construction"]
MONEY = ["sale_amount", "cash_paid", "gross_profit", "net_sales"]
COUNTS = ["created", "paid", "cancelled", "both"]
VALUES = {"platform": PLATFORM_MEMBERS, "division": DIVISION_MEMBERS, "shop_type": ["1", "2"], "construction": ["drop"]}


def cell_number() -> Column:
    """One whole number for the values of all filters, so that rows per order stay small."""
    number = F.lit(0).cast("long")
    for name in CELL:
        place = F.array_position(F.array(*map(F.lit, VALUES[name])), F.col(name))
        number = number * (len(VALUES[name]) + 1) + F.coalesce(place, F.lit(0))
    return number


def cell_values(number: Column) -> dict[str, Column]:
    """The values of all filters that ``cell_number`` stands for."""
    found = {}
    for name in reversed(CELL):
        n = len(VALUES[name]) + 1
        found[name] = F.get(F.array(*map(F.lit, VALUES[name])), (number % n).cast("int") - 1)
        number = ((number - number % n) / n).cast("long")
    return found


def with_cells_above(cells: DataFrame) -> DataFrame:
    """Every row of ``cells`` once for each cell that holds it: each filter set to its value or lifted."""
    for name in CELL:
        lifted = F.lit("keep" if name == "construction" else "all")
        cells = cells.withColumn(name, F.explode(F.array_compact(F.array(F.col(name), lifted))))
    return cells


def metric_cube(lines: DataFrame, start, end) -> DataFrame:
    """Amount, cash, profit, margin and cancel rate per day, stage and filter combination with rows.

    ``construction`` is 'keep', or 'drop' for rows known not to be construction orders.
    """
    finest = {"platform": platform_bucket(), "division": division_bucket("division_id"),
              "shop_type": F.when(F.col("shop_type").isin(1, 2), F.col("shop_type").cast("string")),
              "construction": F.when(~F.col("is_construction"), F.lit("drop"))}
    rows = lines.filter(day_between("day", start, end) & not_return())
    sums = (distinct_rows(rows.filter(~stage_is("cancelled")).withColumns(finest), ["day", "stage", *CELL, *MONEY])
            .groupBy("day", "stage", *CELL).agg(*[F.sum(c).alias(c) for c in MONEY]))
    sums = with_cells_above(sums).groupBy("day", "stage", *CELL).agg(*[F.sum(c).alias(c) for c in MONEY])

    flags = COUNTS[:3]
    # An order's stages in a cell are the lowest three bits, the cell lies above them.
    stages = sum((F.max(F.when(stage_is(k), 1 << i).otherwise(0)) for i, k in enumerate(flags)), F.lit(0))
    # As many partitions as days: an order meets all cells above its own in one task, which takes far more memory than its rows.
    days = (as_date(end) - as_date(start)).days + 1
    orders = (rows.withColumns(finest).select("day", "order_id", "stage", cell_number().alias("cell"))
              .repartition(max(days, 1), "day", "order_id")
              .groupBy("day", "order_id", "cell").agg(stages.alias("stages"))
              .select("day", "order_id", (F.col("cell") * 8 + F.col("stages")).alias("cell"),
                      F.count("*").over(Window.partitionBy("day", "order_id")).alias("cells")))

    def read(rows: DataFrame) -> DataFrame:
        held = {k: F.col("cell").bitwiseAND(1 << i) != 0 for i, k in enumerate(flags)}
        return with_cells_above(rows.withColumns(held | cell_values(F.shiftright("cell", 3))).drop("cell"))

    counted = dict(zip(COUNTS, [*map(F.col, flags), F.col("paid") & F.col("cancelled")]))
    single = (read(orders.filter("cells = 1").groupBy("day", "cell").agg(F.count("*").alias("n")))
              .groupBy("day", *CELL).agg(*[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(k) for k, c in counted.items()]))
    spread = (read(orders.filter("cells > 1").drop("cells"))
              .groupBy("day", "order_id", *CELL).agg(*[F.max(k).alias(k) for k in flags])
              .groupBy("day", *CELL).agg(*[F.count_if(c).alias(k) for k, c in counted.items()]))
    counts = single.unionByName(spread).groupBy("day", *CELL).agg(*[F.sum(c).alias(c) for c in COUNTS])

    stage, own = F.col("stage"), (F.col("stage") == "shipped") & (F.col("shop_type") != "2")
    return sums.join(counts, ["day", *CELL], "left").select(
        "day", "stage", *CELL, F.col("sale_amount").alias("amount"),
        F.when(stage == "created", ratio_decimal("cancelled", "created", 2, scale=100))
        .when(stage == "paid", ratio_decimal("both", "paid", 2, scale=100)).alias("cancel_rate"),
        "cash_paid", "gross_profit", F.when(own, ratio_decimal("gross_profit", "net_sales", 2, scale=100)).alias("margin"))


def suspicious_filter_grid(lines: DataFrame, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Metrics that are missing, zero or a full 100 per cent, for every day, stage and filter combination.

    A combination without rows is missing as a whole.  Profit and margin are judged for shipped
    own-stock rows only, cash from payment on, cancel rates before shipping.
    """
    cube = metric_cube(lines, start, end)
    choices = {"stage": ["created", "paid", "shipped"], "platform": [*PLATFORM_MEMBERS, "all"],
               "division": [*DIVISION_MEMBERS, "all"], "shop_type": ["1", "2", "all"], "construction": ["keep", "drop"]}
    grid = date_spine(lines.sparkSession, start, end)
    for name, values in choices.items():
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, values))))

    stage = F.col("stage")
    own = (stage == "shipped") & (F.col("shop_type") != "2")
    judged = {"amount": (F.lit(True), False), "cancel_rate": (stage != "shipped", True), "cash_paid": (stage != "created", False),
              "gross_profit": (own, False), "margin": (own, True)}

    def flag(name: str, applies: Column, percentage: bool) -> Column:
        value = F.col(name)
        found = F.when(value.isNull(), "missing").when(value == 0, "zero").when(F.lit(percentage) & (value == 100), "full")
        return F.struct(F.lit(name).alias("metric"), F.when(applies, found).alias("flag"))

    flags = F.when(F.col("has_rows"), F.array(*[flag(k, *v) for k, v in judged.items()])) \
        .otherwise(F.array(F.struct(F.lit("all").alias("metric"), F.lit("missing").alias("flag"))))
    return (grid.join(cube.withColumn("has_rows", F.lit(True)), ["day", "stage", *CELL], "left")
            .select("day", "stage", *CELL, F.inline(flags)).filter("flag is not null"))


def suspicious_filter_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicious_filter_grid(read_table(spark, data_dir, "order_lines"))


def suspicious_filter_grid_sql(start="2025-01-01", end="2025-12-31") -> str:
    return f"""
WITH r AS (SELECT DISTINCT *, CASE WHEN source IS NULL OR source <> 1 THEN 'outside' WHEN platform = 0 THEN 'pc' WHEN platform IN (1, 2) THEN 'app'
                  WHEN platform BETWEEN 3 AND 9 THEN 'mini' WHEN platform IN (12, 20) THEN 'mobile_web' ELSE 'other' END AS p,
                  CASE WHEN division_id IN (5, 12) THEN 'books' WHEN division_id IN (1, 4, 9, 15, 16) THEN 'general' WHEN division_id = 6 THEN 'digital'
                  WHEN division_id = 3 THEN 'apparel' WHEN division_id IN (20, 21, 23) THEN 'creative' ELSE 'other' END AS d
           FROM order_lines WHERE NOT is_return AND day BETWEEN DATE '{start}' AND DATE '{end}'),
     a AS (SELECT *, unnest([p, 'all']) AS platform_ FROM r), b AS (SELECT *, unnest([d, 'all']) AS division FROM a),
     c AS (SELECT *, unnest([CAST(shop_type AS VARCHAR), 'all']) AS shop FROM b),
     x AS (SELECT *, unnest(['keep', CASE WHEN NOT is_construction THEN 'drop' END]) AS construction FROM c),
     o AS (SELECT day, platform_, division, shop, construction, order_id, bool_or(stage = 'created') AS c, bool_or(stage = 'paid') AS p,
                  bool_or(stage = 'cancelled') AS x FROM x GROUP BY ALL),
     k AS (SELECT day, platform_, division, shop, construction, count(*) FILTER (WHERE c) AS c, count(*) FILTER (WHERE p) AS p,
                  count(*) FILTER (WHERE x) AS x, count(*) FILTER (WHERE p AND x) AS px FROM o GROUP BY ALL),
     m AS (SELECT day, stage, platform_, division, shop, construction, sum(sale_amount) AS amount, sum(cash_paid) AS cash,
                  sum(gross_profit) AS profit, sum(net_sales) AS net FROM x WHERE stage <> 'cancelled' GROUP BY ALL),
     g AS (SELECT * FROM (SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS day),
                  (SELECT unnest(['created', 'paid', 'shipped']) AS stage),
                  (SELECT unnest(['pc', 'app', 'mini', 'mobile_web', 'other', 'outside', 'all']) AS platform_),
                  (SELECT unnest(['books', 'general', 'digital', 'apparel', 'creative', 'other', 'all']) AS division),
                  (SELECT unnest(['1', '2', 'all']) AS shop), (SELECT unnest(['keep', 'drop']) AS construction)),
     j AS (SELECT g.*, m.amount IS NULL AS empty, amount, cash, profit, net, k.c, k.p, k.x, px FROM g
           LEFT JOIN m USING (day, stage, platform_, division, shop, construction) LEFT JOIN k USING (day, platform_, division, shop, construction)),
     v AS (SELECT *, 'amount' AS metric, CAST(amount AS DOUBLE) AS value, false AS pct FROM j WHERE NOT empty
           UNION ALL SELECT *, 'cancel_rate', CASE WHEN stage = 'created' THEN round(x * 100.0 / nullif(c, 0), 2) ELSE round(px * 100.0 / nullif(p, 0), 2) END,
                            true FROM j WHERE NOT empty AND stage <> 'shipped'
           UNION ALL SELECT *, 'cash_paid', cash, false FROM j WHERE NOT empty AND stage <> 'created'
           UNION ALL SELECT *, 'gross_profit', profit, false FROM j WHERE NOT empty AND stage = 'shipped' AND shop <> '2'
           UNION ALL SELECT *, 'margin', round(profit * 100.0 / nullif(net, 0), 2), true FROM j WHERE NOT empty AND stage = 'shipped' AND shop <> '2')
SELECT day, stage, platform_ AS platform, division, shop AS shop_type, construction, metric,
       CASE WHEN value IS NULL THEN 'missing' WHEN value = 0 THEN 'zero' ELSE 'full' END AS flag
FROM v WHERE value IS NULL OR value = 0 OR pct AND value = 100
UNION ALL SELECT day, stage, platform_, division, shop, construction, 'all', 'missing' FROM j WHERE empty"""


SUSPICIOUS_FILTER_GRID_SQL = suspicious_filter_grid_sql()
