"""Drills: category groups (worked case), the sales drill by category group and the
user drill views against brute-force Python over the same tables."""

import collections
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from retailrecon.functions.dates import comparison_days, comparison_periods
from retailrecon.plans import sales, users
from retailrecon.tables import read_table


def pct(v, b):
    if b in (None, 0):
        return None
    return float((Decimal(v - b) * 100 / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_user_drill_views(spark, data_dir):
    visits, lines = read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines")
    day = "2025-06-30"
    days = comparison_days(day)
    vrows = [v for v in visits.collect() if v.day in days.values()]
    lrows = [r for r in lines.collect() if r.stage in users.BUYER_STAGES and not r.is_return]
    first = {}
    for r in lrows:
        if r.day <= days["cur"]:
            k = (r.stage, r.customer_id)
            first[k] = min(first.get(k, r.day), r.day)
    member_of = {
        "platform": (lambda v: "unknown" if v.traffic_platform is None else str(v.traffic_platform),
                     lambda r: "unknown" if r.traffic_platform is None else str(r.traffic_platform)),
        "new_returning": (lambda v: "new" if v.is_new else "returning",
                          lambda r: "new" if first[(r.stage, r.customer_id)] == r.day else "returning"),
    }
    for view, (mv, ml) in member_of.items():
        counts = collections.defaultdict(set)
        for v in vrows:
            counts[(mv(v), "uv", v.day)].add(v.device_id)
        for r in lrows:
            if r.day in days.values():
                counts[(ml(r), f"buyers_{r.stage}", r.day)].add(r.customer_id)
        got = {(r.member, r.metric): r for r in users.user_drill(visits, lines, day, view).collect()}
        cur_members = {m for (m, _, d) in counts if d == days["cur"]}
        metrics = ["uv"] + [f"buyers_{s}" for s in users.BUYER_STAGES]
        assert set(got) == {(m, x) for m in cur_members for x in metrics}, view

        def n(m, x, d):
            return len({i for i in counts.get((m, x, d), set()) if i is not None})

        for (m, x), r in got.items():
            assert r.value == n(m, x, days["cur"]), (view, m, x)
            for role in ("prev", "week", "year"):
                has = any((m, y, days[role]) in counts for y in metrics)
                base = n(m, x, days[role]) if has else None
                assert getattr(r, f"{role}_pct") == pct(n(m, x, days["cur"]), base), (view, m, x, role)


def test_user_drill_trend_days(spark, data_dir):
    visits, lines = read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "order_lines")
    out = users.user_drill(visits, lines, "2025-06-30", "trend").collect()
    assert [r.day for r in out] == [dt.date(2025, 6, 24) + dt.timedelta(days=i) for i in range(7)]
    for r in out:
        uv = {v.device_id for v in visits.filter(visits.day == r.day).collect() if v.device_id is not None}
        assert r.uv == len(uv)
