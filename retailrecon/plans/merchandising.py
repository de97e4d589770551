"""Merchandising lists: category bestsellers, new arrivals, catalogue pages, current
category names, the category tree, pinned-list merges and list checks.

Top-n per category uses ``row_number`` with a bound; Spark applies the bound
inside each partition before the shuffle (a window group limit), so a large
category costs only n rows per task in the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import category_ancestor, division_bucket
from ..functions.dates import as_date, day_between, month_bounds
from ..operators.diff import diff_ranked_lists
from ..operators.hierarchy import transitive_closure
from ..operators.sampling import with_group_positions
from ..tables import distinct_rows, read_table
from .common import sales_of


def category_bestsellers(lines: DataFrame, month: str = "2025-06", n: int = 30) -> DataFrame:
    """Top ``n`` products per level-3 category by paid units in a month."""
    start, end = month_bounds(month)
    rows = distinct_rows(lines.filter(sales_of("paid") & day_between("day", start, end)
                                      & F.col("category_path").isNotNull()))
    per = (rows.withColumn("category", category_ancestor("category_path", 3))
           .groupBy("category", "product_id").agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("category").orderBy(F.desc("units"), "product_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("category", "rank", "product_id", F.col("units").cast("bigint").alias("units")))


def new_arrivals(products: DataFrame, day="2025-12-31", n: int = 500) -> DataFrame:
    """Newest ``n`` products per level-2 category by first stock date; unsellable products
    are removed after the cut, so ranks keep their values."""
    d = as_date(day)
    rows = products.filter((F.col("first_stock_date") <= F.lit(d)) & F.col("category_path").isNotNull())
    w = Window.partitionBy("category").orderBy("first_stock_date", "product_id")
    ranked = (rows.withColumn("category", category_ancestor("category_path", 2))
              .withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n))
    return (ranked.filter(F.coalesce(F.col("sellable"), F.lit(True)))
            .select("category", "rank", "product_id", "first_stock_date"))


def paginate_products(products: DataFrame, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the catalogue by list price (high first, nulls last), then product id,
    with each row's position and the total number of products."""
    lo = (page - 1) * size
    order = [F.col("list_price").desc_nulls_last(), F.col("product_id").asc()]
    rows = products.select("product_id", "list_price").orderBy(*order).offset(lo).limit(size)
    total = products.agg(F.count("*")).scalar()
    w = Window.orderBy(*order)
    return rows.select((F.row_number().over(w) + lo).cast("bigint").alias("position"),
                       "product_id", "list_price", total.cast("bigint").alias("total"))


def current_category_names(categories: DataFrame) -> DataFrame:
    """Latest version of each category by change time (unknown times are oldest; ties go
    to the greatest name) and how many versions it has."""
    version = F.struct(F.col("changed_at").isNotNull(), "changed_at", "name", "category_path", "level")
    return (categories.groupBy("category_id")
            .agg(F.max_by(F.struct("category_path", "level", "name"), version).alias("v"),
                 F.count("*").alias("version_count"))
            .select("category_id", "v.category_path", "v.level", "v.name", "version_count"))


def category_parent(path: str = "category_path"):
    """The path with its last segment that is not ``00`` replaced by ``00``."""
    segs = F.split(F.col(path), r"\.")
    depth = F.size(F.filter(segs, lambda s: s != "00"))
    return F.when(depth > 1, F.array_join(
        F.transform(segs, lambda s, i: F.when(i == depth - 1, F.lit("00")).otherwise(s)), "."))


def category_descendants(categories: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair of the category tree with the level difference.

    A path's parent is its path one level up, when that path exists; the
    closure follows those links to a fixed point.
    """
    nodes = categories.select("category_path").distinct()
    with_parent = nodes.select(F.col("category_path").alias("child"),
                               category_parent("category_path").alias("parent"))
    edges = with_parent.join(nodes.withColumnRenamed("category_path", "parent"), "parent", "left_semi")
    return transitive_closure(edges).select("ancestor", "descendant", F.col("depth").cast("int"))


def merge_pinned_lists(base: DataFrame, pins: DataFrame, n: int = 500) -> DataFrame:
    """Pinned products first in pin order, then base items not pinned, cut to ``n``.

    Both inputs are ``(category, position, product_id)``.  A product pinned
    twice keeps its first pin; categories with pins but no base list are cut
    and deduplicated the same way.
    """
    p = pins.select("category", "product_id", F.lit(0).alias("_src"), "position")
    b = base.select("category", "product_id", F.lit(1).alias("_src"), "position")
    both = p.unionByName(b)
    first = (both.groupBy("category", "product_id")
             .agg(F.min(F.struct("_src", "position")).alias("k")))
    w = Window.partitionBy("category").orderBy("k", "product_id")
    return (first.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= n).select("category", "position", "product_id"))


def pinned_arrival_lists(products: DataFrame, day="2025-12-31", days: int = 30, n: int = 500) -> DataFrame:
    """``(category, position, product_id)`` of each level-2 category's new arrivals: sellable products of the
    last ``days`` days first, latest first, then the other new arrivals, cut to ``n``."""
    d = as_date(day)
    recent = products.filter(F.col("sellable") & F.col("category_path").isNotNull()
                             & F.col("first_stock_date").between(F.lit(d - dt.timedelta(days=days - 1)), F.lit(d)))
    order = Window.partitionBy("category").orderBy(F.desc("first_stock_date"), "product_id")
    pins = (recent.withColumn("category", category_ancestor("category_path", 2))
            .withColumn("position", F.row_number().over(order)).filter(F.col("position") <= n))
    base = new_arrivals(products, day, n).withColumnRenamed("rank", "position")
    return merge_pinned_lists(base, pins, n)


def check_arrival_lists(products: DataFrame, published: DataFrame, day="2025-12-31") -> DataFrame:
    """Differences between the new-arrival lists and ``published`` ones (``category``, ``ids`` in order)."""
    actual = published.select("category", F.posexplode_outer("ids").alias("position", "product_id"))
    expected = pinned_arrival_lists(products, day)
    found = diff_ranked_lists(expected, actual.withColumn("position", F.col("position") + 1), "category", "product_id")
    return found.select("category", "position", "status", "expected", "actual")


# ------------------------------------------------------------------------------- jobs

def category_bestsellers_job(spark, data_dir, month="2025-06"):
    return category_bestsellers(read_table(spark, data_dir, "order_lines"), month)


def new_arrivals_job(spark, data_dir, day="2025-12-31"):
    return new_arrivals(read_table(spark, data_dir, "products"), day)


def paginate_products_job(spark, data_dir, page=3, size=50):
    return paginate_products(read_table(spark, data_dir, "products"), page, size)


def current_category_names_job(spark, data_dir):
    return current_category_names(read_table(spark, data_dir, "categories"))


def category_descendants_job(spark, data_dir):
    return category_descendants(read_table(spark, data_dir, "categories"))


# --------------------------------------------------------------------- cross-check SQL


from ..functions.sqltext import sql_date


def category_bestsellers_sql(month: str = "2025-06") -> str:
    start, end = month_bounds(month)
    return (f"SELECT category, CAST(k AS INTEGER) AS rank, product_id, units FROM (SELECT category, product_id, units, "
            f"row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS k FROM ("
            f"SELECT substr(category_path, 1, 8) || '.00.00.00' AS category, product_id, sum(quantity) AS units "
            f"FROM (SELECT DISTINCT * FROM order_lines WHERE stage = 'paid' AND NOT is_return "
            f"AND day BETWEEN {sql_date(start)} AND {sql_date(end)} AND category_path IS NOT NULL) GROUP BY 1, 2)) "
            f"WHERE k <= 30")


def new_arrivals_sql(day="2025-12-31") -> str:
    return (f"SELECT category, CAST(k AS INTEGER) AS rank, product_id, first_stock_date FROM ("
            f"SELECT substr(category_path, 1, 5) || '.00.00.00.00' AS category, product_id, first_stock_date, sellable, "
            f"row_number() OVER (PARTITION BY substr(category_path, 1, 5) ORDER BY first_stock_date, product_id) AS k "
            f"FROM products WHERE first_stock_date <= {sql_date(day)} AND category_path IS NOT NULL) "
            f"WHERE k <= 500 AND sellable IS DISTINCT FROM false")


def paginate_products_sql(page: int = 3, size: int = 50) -> str:
    lo, hi = (page - 1) * size + 1, page * size
    return (f"SELECT position, product_id, list_price, total FROM (SELECT row_number() OVER (ORDER BY list_price DESC "
            f"NULLS LAST, product_id) AS position, product_id, list_price, count(*) OVER () AS total FROM products) "
            f"WHERE position BETWEEN {lo} AND {hi}")


CURRENT_CATEGORY_NAMES_SQL = (
    "SELECT category_id, category_path, level, name, version_count FROM (SELECT *, count(*) OVER "
    "(PARTITION BY category_id) AS version_count, row_number() OVER (PARTITION BY category_id ORDER BY "
    "changed_at DESC NULLS LAST, name DESC, category_path DESC, level DESC) AS k FROM categories) WHERE k = 1")

CATEGORY_DESCENDANTS_SQL = (
    "WITH RECURSIVE n AS (SELECT DISTINCT category_path AS p, "
    "len(list_filter(string_split(category_path, '.'), lambda x: x <> '00')) AS lvl FROM categories), "
    "e AS (SELECT c.p AS child, par.p AS parent FROM n c JOIN n par ON par.lvl = c.lvl - 1 AND par.p = "
    "array_to_string(list_transform(generate_series(1, 6), lambda i: CASE WHEN i = c.lvl THEN '00' "
    "ELSE string_split(c.p, '.')[i] END), '.')), "
    "t(ancestor, descendant, depth) AS (SELECT parent, child, 1 FROM e UNION ALL "
    "SELECT e.parent, t.descendant, t.depth + 1 FROM t JOIN e ON e.child = t.ancestor) "
    "SELECT ancestor, descendant, CAST(depth AS INTEGER) AS depth FROM t")

CATEGORY_BESTSELLERS_SQL = category_bestsellers_sql()
NEW_ARRIVALS_SQL = new_arrivals_sql()
PAGINATE_PRODUCTS_SQL = paginate_products_sql()


def pinned_new_arrivals(lines: DataFrame, products: DataFrame, day="2025-12-31", month: str = "2025-12",
                        pins: int = 10, n: int = 500) -> DataFrame:
    """New-arrival lists per level-2 category with the month's ``pins`` bestsellers of
    the category pinned on top (deduplicated, cut to ``n``)."""
    base = new_arrivals(products, day, n).filter(F.col("product_id").isNotNull()) \
        .select("category", F.col("rank").alias("position"), "product_id")
    start, end = month_bounds(month)
    rows = distinct_rows(lines.filter(sales_of("paid") & day_between("day", start, end)
                                      & F.col("category_path").isNotNull()))
    units = (rows.withColumn("category", category_ancestor("category_path", 2))
             .groupBy("category", "product_id").agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("category").orderBy(F.desc("units"), "product_id")
    top = (units.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= pins)
           .select("category", "position", "product_id"))
    return merge_pinned_lists(base, top, n)


def merge_pinned_lists_job(spark, data_dir):
    return pinned_new_arrivals(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "products"))


# ----------------------------------------------------------------- bestseller boards

# Board names in priority order, highest first: a product listed on several
# boards in one category should carry the badge of the first of them.
BOARD_PRIORITY = ["book_bestsellers", "new_book_hits", "children_bestsellers", "children_new_books"]
# The children's new-book board is the new-hits board cut to this level-2 category.
CHILDREN_CATEGORY = "01.41.00.00.00.00"


def bestseller_boards(ranks: DataFrame, n: int = 30, children_category: str = CHILDREN_CATEGORY) -> DataFrame:
    """Top ``n`` products per board and level-3 category.

    ``ranks``: board, category3_path, category2_path, product_id, sale_qty_rank, where
    a larger ``sale_qty_rank`` is a stronger seller (the boards store a score, so the
    list runs by it descending; product id breaks ties).  The children's new-book
    board is derived from the new-hits board restricted to ``children_category``.
    """
    rows = ranks.select("board", "category3_path", "category2_path", "product_id", "sale_qty_rank")
    children_new = (rows.filter((F.col("board") == "new_book_hits")
                                & (F.col("category2_path") == F.lit(children_category)))
                    .withColumn("board", F.lit("children_new_books")))
    both = rows.filter(F.col("board") != "children_new_books").unionByName(children_new)
    w = Window.partitionBy("board", "category3_path").orderBy(F.desc("sale_qty_rank"), "product_id")
    return (both.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
            .select("board", "category3_path", "position", "product_id"))


def check_board_badges(badges: DataFrame, boards: DataFrame, priority=BOARD_PRIORITY) -> DataFrame:
    """Check that each product badge names the highest-priority board listing the product.

    ``badges``: product_id and the badge link, whose query carries the board name
    (``bang_name_text=``) and the level-3 category (``sec_catpath=``).  ``boards``: the
    output of :func:`bestseller_boards`.  A badge whose product no board lists in its
    category is not flagged.  One row per badge: the board it names, the board it
    should name, and ``passed``.
    """
    spark = boards.sparkSession
    # A fixed, tiny table of board priorities (bounded broadcast).
    ranks = F.broadcast(spark.createDataFrame(list(enumerate(priority)), "board_priority int, board string"))
    listed = (boards.join(ranks, "board")
              .groupBy("product_id", F.col("category3_path").alias("category_path"))
              .agg(F.min_by("board", "board_priority").alias("expected_board")))
    parsed = badges.select(
        "product_id", "badge_url",
        F.regexp_extract("badge_url", r"bang_name_text=([^&]*)&", 1).alias("badge_board"),
        F.regexp_extract("badge_url", r"sec_catpath=([^&]*)&", 1).alias("category_path"))
    joined = parsed.join(listed, ["product_id", "category_path"], "left")
    return joined.select("product_id", "category_path", "badge_board", "expected_board",
                         F.coalesce(F.col("expected_board") == F.col("badge_board"), F.lit(True)).alias("passed"))


# --------------------------------------------------------------------- shelf pins

# One item of a shelf's stored text: product id, start and end date, each
# possibly quoted; the text "null" means an open bound.
SHELF_ITEM_PATTERN = r"productId:(.*?),startDate:(.*?),endDate:(.*?),"


def _open_bound(text):
    t = F.regexp_replace(text, '"', "")
    return F.when((t == "null") | (t == ""), F.lit(None).cast("date")).otherwise(F.try_to_date(t))


def active_pins(shelves: DataFrame, shelf_pages: DataFrame, products: DataFrame, day,
                changed_after) -> DataFrame:
    """Sellable products pinned on book shelves changed after ``changed_after`` on live
    pages, with the shelf and the item both valid on ``day``, mapped to their level-2
    category and numbered per category by change time, shelf id and place on the shelf.

    ``shelves``: shelf_id, page_id, floor_type, floor_data (item text), start_date,
    end_date, changed_at.  ``shelf_pages``: page_id, status (1 live).
    """
    d = F.lit(as_date(day))
    live = shelf_pages.filter(F.col("status") == 1).select("page_id")
    chosen = (shelves.filter((F.col("floor_type") == "book-shelf")
                             & (F.col("changed_at") > F.lit(changed_after).cast("timestamp"))
                             & (F.col("end_date").isNull() | (F.col("end_date") >= d))
                             & (F.col("start_date").isNull() | (F.col("start_date") <= d)))
              .join(live, "page_id", "left_semi"))
    ids = F.regexp_extract_all("floor_data", F.lit(SHELF_ITEM_PATTERN), 1)
    starts = F.regexp_extract_all("floor_data", F.lit(SHELF_ITEM_PATTERN), 2)
    ends = F.regexp_extract_all("floor_data", F.lit(SHELF_ITEM_PATTERN), 3)
    items = (chosen.select("shelf_id", "changed_at",
                           F.posexplode(F.arrays_zip(ids.alias("id"), starts.alias("s"), ends.alias("e"))))
             .select("shelf_id", "changed_at", F.col("pos").alias("shelf_position"),
                     F.regexp_replace(F.trim("col.id"), '"', "").try_cast("bigint").alias("product_id"),
                     _open_bound("col.s").alias("item_start"), _open_bound("col.e").alias("item_end"))
             .filter(F.col("product_id").isNotNull()
                     & (F.col("item_end").isNull() | (F.col("item_end") >= d))
                     & (F.col("item_start").isNull() | (F.col("item_start") <= d))))
    sellable = products.filter(F.col("sellable") & F.col("category_path").isNotNull()).select(
        "product_id", category_ancestor("category_path", 2).alias("category"))
    pinned = items.join(sellable, "product_id")
    ranked = with_group_positions(pinned, ["category"], ["changed_at", "shelf_id", "shelf_position"], "position")
    return ranked.select("category", "position", "product_id", "shelf_id", "shelf_position", "changed_at")


# ------------------------------------------------------------- division categories

NEVER_EXPIRES = "2999-01-01"


def division_category_map(links: DataFrame, divisions: DataFrame, categories: DataFrame,
                          day=None) -> DataFrame:
    """Links of enabled divisions to categories of level 2 or above that have not expired,
    with the category's current name and the division's reporting bucket.

    ``links``: division_id, category_path, expiration_date (``NEVER_EXPIRES`` for
    open links); a link that expires after ``day`` (today if not given) counts.
    ``divisions``: division_id, division_name, is_enabled.  ``categories``: the
    rename history.  Repeated links and division rows collapse to one.
    """
    live = F.col("expiration_date") > (F.current_date() if day is None else F.lit(as_date(day)))
    upper = F.split("category_path", r"\.")[2] == "00"
    enabled = (divisions.filter(F.col("is_enabled")).groupBy("division_id")
               .agg(F.min("division_name").alias("division_name")))
    kept = links.filter(live & upper).select("division_id", "category_path").distinct()
    names = (categories.filter(F.split("category_path", r"\.")[2] == "00")
             .groupBy("category_path")
             .agg(F.max_by("name", F.struct(F.col("changed_at").isNotNull(), "changed_at", "name"))
                  .alias("category_name")))
    return (kept.join(enabled, "division_id").join(names, "category_path", "left")
            .select("division_id", "division_name", division_bucket("division_id").alias("division_group"),
                    "category_path", "category_name"))
