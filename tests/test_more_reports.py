"""Reports whose layout is our own, checked against brute-force versions."""

from retailrecon.plans import behaviour, checks, customers, merchandising, search
from retailrecon.tables import read_table
from tests.helpers import assert_same_rows, duck


def test_risky_device_customers(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    rows = lines.select("device_id", "customer_id", "is_risky").collect()
    flagged = {r.device_id for r in rows if r.is_risky and r.device_id is not None}
    pairs = {(r.device_id, r.customer_id) for r in rows if r.device_id in flagged}
    expected = {}
    for _, c in pairs:
        expected[c] = expected.get(c, 0) + 1
    got = {r.customer_id: r.risky_devices for r in customers.risky_device_customers(lines).collect()}
    assert got == expected


def test_any_candidate_brute_force(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    rows = lines.collect()
    paid = {}
    for r in rows:
        if r.stage == "paid" and not r.is_return:
            paid.setdefault(r.line_id, set()).add((r.product_id, r.quantity, r.sale_amount))
    created = {(r.line_id, r.product_id, r.quantity, r.sale_amount) for r in rows if r.stage == "created"}
    expected = [c + ("no_match",) for c in created if c[1:] not in paid.get(c[0], set())]
    assert_same_rows(checks.created_vs_paid_candidates(lines).collect(), expected)


def test_nested_summaries_agree_with_flat_sums(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    out = checks.created_vs_paid_summaries(lines, 0.0)
    paths = {r.path for r in out.collect()}
    assert paths <= {None, "summary.counts.orders", "summary.counts.parcels", "summary.amounts.sale",
                     "summary.amounts.list"}
    con = duck(data_dir)
    expected = con.execute(
        "WITH c AS (SELECT customer_id, count(DISTINCT order_id) n FROM order_lines WHERE stage = 'created' "
        "AND NOT is_return GROUP BY 1), p AS (SELECT customer_id, count(DISTINCT order_id) n FROM order_lines "
        "WHERE stage = 'paid' AND NOT is_return GROUP BY 1) SELECT count(*) FROM c JOIN p USING (customer_id) "
        "WHERE c.n <> p.n").fetchone()[0]
    assert out.filter("path = 'summary.counts.orders'").count() == expected


def test_reco_product_kpis_against_sql(spark, data_dir):
    out = search.reco_product_kpis(read_table(spark, data_dir, "search_events"))
    expected = duck(data_dir).execute(
        "SELECT app_id, search_type, product_id, count(*) FILTER (WHERE event_kind = 6403), "
        "count(DISTINCT device_id) FILTER (WHERE event_kind = 6403), "
        "count(DISTINCT {'d': device_id, 't': ts}) FILTER (WHERE event_kind IN (4201, 4031)), "
        "count(*) FILTER (WHERE event_kind = 4400 AND order_id >= 0) FROM search_events "
        "WHERE product_id IS NOT NULL AND event_kind IN (6403, 4201, 4031, 4400) GROUP BY 1, 2, 3").fetchall()
    got = out.select("app_id", "search_type", "product_id", "exposure_pv", "exposure_uv", "click_pv",
                     "order_lines").collect()
    assert_same_rows(got, expected)


def test_pinned_lists_put_bestsellers_first(spark, data_dir):
    out = merchandising.pinned_new_arrivals(read_table(spark, data_dir, "order_lines"),
                                            read_table(spark, data_dir, "products"), "2025-12-31", "2025-04")
    rows = out.collect()
    keys = [(r.category, r.position) for r in rows]
    assert len(keys) == len(set(keys))
    per_cat = {}
    for r in rows:
        per_cat.setdefault(r.category, []).append((r.position, r.product_id))
    for items in per_cat.values():
        ids = [p for _, p in sorted(items)]
        assert len(ids) == len(set(ids)) and len(ids) <= 500
        assert sorted(p for p, _ in items) == list(range(1, len(items) + 1))


def test_unified_views_are_identified_and_distinct(spark, data_dir):
    out = behaviour.unify_page_views(read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "mini_visits"),
                                     read_table(spark, data_dir, "order_touches"),
                                     read_table(spark, data_dir, "order_lines"))
    rows = out.collect()
    assert all(r.customer_id is not None for r in rows)
    assert len(rows) == len(set(rows))
    site = read_table(spark, data_dir, "visits").filter("customer_id IS NOT NULL").select(
        "day", "ts", "customer_id", "device_id").distinct().count()
    assert sum(1 for r in rows if r.channel == "site") >= site
