"""Worked cases for boards and badges, shelf pins, division links, campaign follow-up
views and the source-order-system check, on small rows built here (odd ones included)."""

import datetime as dt
from decimal import Decimal

from retailrecon.plans import behaviour, checks, merchandising

D = dt.date
T = dt.datetime


def test_boards_and_badges(spark):
    ranks = spark.createDataFrame([
        ("book_bestsellers", "01.41.01.00.00.00", "01.41.00.00.00.00", 1, 50),
        ("book_bestsellers", "01.41.01.00.00.00", "01.41.00.00.00.00", 2, 70),
        ("new_book_hits", "01.41.01.00.00.00", "01.41.00.00.00.00", 3, 10),
        ("new_book_hits", "01.41.01.00.00.00", "01.41.00.00.00.00", 1, 10),
        ("new_book_hits", "02.01.01.00.00.00", "02.01.00.00.00.00", 4, 5),
    ], "board string, category3_path string, category2_path string, product_id bigint, sale_qty_rank bigint")
    boards = merchandising.bestseller_boards(ranks, n=2)
    got = {(r.board, r.category3_path, r.position): r.product_id for r in boards.collect()}
    assert got == {
        ("book_bestsellers", "01.41.01.00.00.00", 1): 2, ("book_bestsellers", "01.41.01.00.00.00", 2): 1,
        ("new_book_hits", "01.41.01.00.00.00", 1): 1, ("new_book_hits", "01.41.01.00.00.00", 2): 3,
        ("new_book_hits", "02.01.01.00.00.00", 1): 4,
        ("children_new_books", "01.41.01.00.00.00", 1): 1, ("children_new_books", "01.41.01.00.00.00", 2): 3,
    }
    badges = spark.createDataFrame([
        (1, "/b?bang_name_text=new_book_hits&x=1&sec_catpath=01.41.01.00.00.00&"),   # should be the book board
        (3, "/b?bang_name_text=new_book_hits&sec_catpath=01.41.01.00.00.00&"),       # right
        (9, "/b?bang_name_text=book_bestsellers&sec_catpath=01.41.01.00.00.00&"),    # listed nowhere
    ], "product_id bigint, badge_url string")
    got = {r.product_id: (r.expected_board, r.passed) for r in merchandising.check_board_badges(badges, boards).collect()}
    assert got == {1: ("book_bestsellers", False), 3: ("new_book_hits", True), 9: (None, True)}


def test_active_pins(spark):
    items = ('productId:"11",startDate:"2025-01-01",endDate:null,'   # open end
             'productId:12,startDate:null,endDate:"2025-06-01",'     # ended before the day
             'productId:"",startDate:null,endDate:null,'             # no id
             'productId:"13",startDate:"2026-01-01",endDate:null,'   # starts after the day
             'productId:"14",startDate:null,endDate:null,'           # unsellable
             'productId:"15",startDate:null,endDate:null,')
    shelves = spark.createDataFrame([
        (1, 10, "book-shelf", items, None, None, T(2025, 9, 1)),
        (2, 10, "book-shelf", 'productId:"16",startDate:null,endDate:null,', None, None, T(2025, 8, 1)),
        (3, 10, "banner", 'productId:"17",startDate:null,endDate:null,', None, None, T(2025, 9, 1)),
        (4, 20, "book-shelf", 'productId:"18",startDate:null,endDate:null,', None, None, T(2025, 9, 1)),
        (5, 10, "book-shelf", 'productId:"19",startDate:null,endDate:null,', None, None, T(2024, 1, 1)),
        (6, 10, "book-shelf", 'productId:"20",startDate:null,endDate:null,', D(2025, 1, 1), D(2025, 3, 1),
         T(2025, 9, 1)),
    ], "shelf_id int, page_id int, floor_type string, floor_data string, start_date date, end_date date, "
       "changed_at timestamp")
    pages = spark.createDataFrame([(10, 1), (20, 0)], "page_id int, status int")
    products = spark.createDataFrame(
        [(p, True, "01.02.03.00.00.00") for p in (11, 12, 13, 15, 16, 17, 18, 19, 20)] + [(14, False, "01.02.00.00.00.00")],
        "product_id bigint, sellable boolean, category_path string")
    got = [(r.category, r.position, r.product_id) for r in
           merchandising.active_pins(shelves, pages, products, "2025-10-01", "2025-06-01").orderBy("position").collect()]
    assert got == [("01.02.00.00.00.00", 1, 16), ("01.02.00.00.00.00", 2, 11), ("01.02.00.00.00.00", 3, 15)]


def test_division_category_map(spark):
    links = spark.createDataFrame([
        (5, "01.00.00.00.00.00", D(2999, 1, 1)), (5, "01.02.00.00.00.00", D(2999, 1, 1)),
        (5, "01.02.00.00.00.00", D(2999, 1, 1)),            # repeated link
        (5, "01.02.03.00.00.00", D(2999, 1, 1)),            # level 3: left out
        (5, "02.00.00.00.00.00", D(2024, 1, 1)),            # expired
        (7, "01.00.00.00.00.00", D(2999, 1, 1)),            # division disabled
    ], "division_id int, category_path string, expiration_date date")
    divisions = spark.createDataFrame([(5, "Books", True), (5, "Books", True), (7, "Toys", False)],
                                      "division_id int, division_name string, is_enabled boolean")
    categories = spark.createDataFrame([
        (1, "01.00.00.00.00.00", 1, "old", T(2020, 1, 1)), (1, "01.00.00.00.00.00", 1, "new", T(2024, 1, 1)),
        (2, "01.02.00.00.00.00", 2, "kids", None),
    ], "category_id bigint, category_path string, level int, name string, changed_at timestamp")
    got = sorted(tuple(r) for r in merchandising.division_category_map(links, divisions, categories).collect())
    assert got == [(5, "Books", "books", "01.00.00.00.00.00", "new"), (5, "Books", "books", "01.02.00.00.00.00", "kids")]


def test_campaign_followup_views(spark):
    views = spark.createDataFrame([
        (D(2025, 3, 2), 1, 100, "S1"), (D(2025, 3, 2), 1, 100, "S1"), (D(2025, 3, 2), 1, 200, "S2"),
        (D(2025, 3, 3), 1, 100, "S1"),                       # two days after: not counted
        (D(2025, 3, 2), None, 100, "S1"),                    # anonymous view
        (D(2025, 3, 2), 2, 300, "S3"),
    ], "day date, customer_id bigint, product_id bigint, supplier_id string")
    sends = spark.createDataFrame([
        (D(2025, 3, 1), 1, 7, 0, "S1", 100, 2), (D(2025, 3, 1), 1, 8, 0, "S2", 999, 2),
        (D(2025, 3, 1), 1, 9, 0, "S1", 100, 1),              # other reach type
        (D(2025, 3, 1), 3, 7, 0, "S1", 100, 2),              # no views next day
    ], "day date, customer_id bigint, task_id int, shop_id bigint, supplier_id string, product_id bigint, "
       "reach_type int")
    got = sorted((r.task_id, r.views, r.product_views, r.supplier_views)
                 for r in behaviour.campaign_followup_views(views, sends).collect())
    assert got == [(7, 3, 2, 2), (8, 3, 0, 1)]


def test_order_replica_finds_each_fault(spark):
    cols = ("stage string, day date, order_id bigint, parcel_id bigint, product_id bigint, customer_id bigint, "
            "source int, quantity bigint, unit_price decimal(18,2), is_return boolean")
    lines = spark.createDataFrame([
        ("created", D(2025, 1, 1), 1, 11, 100, 5, 2, 2, Decimal("9.99"), False),
        ("shipped", D(2025, 1, 3), 1, 11, 100, 5, 2, 2, Decimal("9.99"), False),
        ("created", D(2025, 1, 1), 2, 21, 200, 6, 1, 1, Decimal("5.00"), False),
        ("created", D(2025, 1, 1), 2, 21, 200, 6, 1, 1, Decimal("5.00"), False),   # replayed copy
        ("created", D(2025, 1, 1), 3, 31, 300, 7, 1, 1, Decimal("1.00"), False),   # missing from the replica
        ("shipped", D(2025, 1, 3), 1, 11, 100, 5, 2, -1, Decimal("-9.99"), True),  # return, ignored
    ], cols)
    orders = spark.createDataFrame([
        (11, 1, 5, 21, "TM store", D(2025, 1, 3), 300), (21, 2, 6, 0, "site", None, 100),
    ], "parcel_id bigint, order_id bigint, customer_id bigint, order_type int, order_source string, send_date date, "
       "status int")
    items = spark.createDataFrame([(11, 100, 2, 2, Decimal("9.99")), (21, 200, 2, None, Decimal("5.01"))],
                                  "parcel_id bigint, product_id bigint, order_quantity bigint, allot_quantity bigint, "
                                  "bargain_price decimal(18,2)")
    got = sorted(((r.stage, r.parcel_id, r.field, r.status, r.expected, r.actual) for r in
                  checks.reconcile_order_replica(lines, orders, items, "2025-01-01", "2025-01-31").collect()), key=str)
    assert got == sorted([
        ("created", 31, None, "missing_in_actual", None, None),
        ("created", 21, "ordered_units", "mismatch", "1", "2"),
        ("created", 21, "price", "mismatch", "5.00", "5.01"),
    ], key=str)
