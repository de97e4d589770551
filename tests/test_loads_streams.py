"""Loads and streams: validity rules, rerun safety, merges, and streams that equal
their batch form after a restart."""

import unicodedata

from pyspark.sql import functions as F

from retailrecon.sources.ingest import ingest_order_lines
from retailrecon.sources.sinks import upsert_products
from retailrecon.streaming.enrich_views import enrich_views, stream_enrich_views
from retailrecon.streaming.search_hourly import hourly_running_totals, search_counts, stream_search_hourly
from retailrecon.streaming.search_ingest import ingest_search_events
from retailrecon.tables import SEARCH_EVENTS_SCHEMA, VISITS_SCHEMA, read_table
from tests.conftest import data_dirs
from tests.helpers import assert_same_rows


# Streams write many small day partitions; one table folder is enough for them.
STREAM_DIR = data_dirs()[-1]


def _valid_py(r):
    return (r.stage in ("created", "paid", "shipped", "cancelled") and r.day is not None and r.line_id is not None
            and r.line_id.strip() != "" and r.order_id is not None and r.quantity is not None and r.quantity != 0
            and r.is_return is not None and (r.quantity < 0) == r.is_return
            and (not r.is_return or r.stage == "shipped"))


def test_ingest_order_lines(spark, data_dir, scratch):
    raw = read_table(spark, data_dir, "order_lines")
    rows = raw.collect()
    expected = {tuple(r) for r in rows if _valid_py(r)}
    out = ingest_order_lines(raw, f"{scratch}/t", f"{scratch}/q")
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(expected) and set(got) == expected
    quarantined = spark.read.schema(raw.schema.add("reason", "string")).parquet(f"{scratch}/q")
    assert quarantined.count() == sum(1 for r in rows if not _valid_py(r))
    # A rerun on one day replaces only that day's partitions.
    day = rows[0].day
    before = spark.read.parquet(f"{scratch}/t").count()
    ingest_order_lines(raw.filter(F.col("day") == day), f"{scratch}/t", f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/t").count() == before


def test_a_stopped_load_loses_nothing(spark, scratch):
    """A first load, then one that stopped after some of its files, then the whole second load again."""
    lines = read_table(spark, STREAM_DIR, "order_lines").filter("day between '2025-03-01' and '2025-03-04'")
    first, second = lines.filter("crc32(line_id) % 3 = 0"), lines.filter("crc32(line_id) % 3 > 0 or quantity = 0")
    ingest_order_lines(first, f"{scratch}/t", f"{scratch}/q")
    held = {tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()}
    ingest_order_lines(second.filter("stage = 'created' and crc32(line_id) % 2 = 0"), f"{scratch}/t", f"{scratch}/q")
    assert held <= {tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()}
    ingest_order_lines(second, f"{scratch}/t", f"{scratch}/q")
    ingest_order_lines(second, f"{scratch}/t", f"{scratch}/q")
    found = spark.read.schema(lines.schema).parquet(f"{scratch}/t").select(*lines.columns).collect()
    assert len(found) == len({*found}) and {tuple(r) for r in found} == {tuple(r) for r in lines.collect() if _valid_py(r)}


def test_later_loads_keep_quarantined_rows(spark, scratch):
    lines = read_table(spark, STREAM_DIR, "order_lines").filter("day = '2025-03-01' and not is_return").limit(3)
    for quantity in (0, -1, -1):
        ingest_order_lines(lines.withColumn("quantity", F.lit(quantity).cast("long")), f"{scratch}/t", f"{scratch}/q")
    reasons = [r.reason for r in spark.read.parquet(f"{scratch}/q").collect()]
    assert sorted(reasons) == ["sign_mismatch"] * len({*lines.collect()}) + ["zero_quantity"] * len({*lines.collect()})


def test_upsert_products_is_idempotent(spark, data_dir, scratch):
    products = read_table(spark, data_dir, "products")
    first = upsert_products(products, f"{scratch}/p")
    again = upsert_products(products, f"{scratch}/p")
    assert_same_rows(first.collect(), products.collect())
    assert_same_rows(again.collect(), products.collect())
    change = products.limit(3).withColumn("name", F.lit("renamed"))
    merged = upsert_products(change, f"{scratch}/p")
    assert merged.count() == products.count()
    assert merged.filter(F.col("name") == "renamed").count() == 3


def _split_source(df, folder, parts):
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_search_ingest_restart(spark, scratch):
    data_dir = STREAM_DIR
    events = read_table(spark, data_dir, "search_events")
    a, b = events.randomSplit([0.5, 0.5], seed=3)
    src = f"{scratch}/src"
    a.repartition(3).write.parquet(src)
    ingest_search_events(spark, src, SEARCH_EVENTS_SCHEMA, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", 2)
    b.repartition(2).write.mode("append").parquet(src)
    out = ingest_search_events(spark, src, SEARCH_EVENTS_SCHEMA, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck", 2)
    rows = events.collect()
    known = [r for r in rows if r.event_kind in (4311, 6403, 4201, 4031, 4400)]
    got = out.collect()
    assert len(got) == len(known)
    for r in got[:500]:
        w = None if r.word is None else (unicodedata.normalize("NFKC", r.word).strip().lower() or None)
        assert r.word_norm == w
    bad = spark.read.schema(events.schema.add("reason", "string")).parquet(f"{scratch}/q")
    assert bad.count() == len(rows) - len(known)


def test_hourly_stream_equals_batch_after_restart(spark, scratch):
    data_dir = STREAM_DIR
    events = read_table(spark, data_dir, "search_events")
    a, b = events.randomSplit([0.6, 0.4], seed=5)
    src = f"{scratch}/src"
    a.repartition(2).write.parquet(src)
    stream_search_hourly(spark, src, SEARCH_EVENTS_SCHEMA, f"{scratch}/table", f"{scratch}/ck", 2)
    b.repartition(2).write.mode("append").parquet(src)
    out = stream_search_hourly(spark, src, SEARCH_EVENTS_SCHEMA, f"{scratch}/table", f"{scratch}/ck", 2)
    batch = hourly_running_totals(search_counts(events))
    assert_same_rows(out.collect(), batch.collect())
    # Brute force on the plain rows.
    acc = {}
    for r in events.filter("event_kind = 4311").collect():
        w = None if r.word is None else (unicodedata.normalize("NFKC", r.word).strip().lower() or None)
        if w is None:
            continue
        acc.setdefault((r.ts.date(), w), []).append((r.ts.hour, r.device_id))
    expected = []
    for (d, w), items in acc.items():
        for h in sorted({h for h, _ in items}):
            upto = [x for x in items if x[0] <= h]
            expected.append((d, h, w, len(upto), len({dev for _, dev in upto if dev is not None})))
    assert_same_rows(batch.collect(), expected)


def test_enriched_views_stream(spark, scratch):
    data_dir = STREAM_DIR
    visits = read_table(spark, data_dir, "visits")
    products = read_table(spark, data_dir, "products")
    src = f"{scratch}/src"
    visits.repartition(3).write.parquet(src)
    out = stream_enrich_views(spark, src, VISITS_SCHEMA, products, f"{scratch}/t", f"{scratch}/ck")
    assert_same_rows(out.collect(), enrich_views(visits, products).collect())
    assert out.count() == visits.count()


def test_reports_on_the_clean_table_skip_deduplication(spark, data_dir, scratch):
    from retailrecon.plans import sales
    from retailrecon.sources.ingest import read_clean_lines
    raw = read_table(spark, data_dir, "order_lines")
    ingest_order_lines(raw, f"{scratch}/t", f"{scratch}/q")
    clean = read_clean_lines(spark, f"{scratch}/t", raw.schema)
    report = sales.sales_by_division(clean, "paid", "2025-04-07")
    from_raw = sales.sales_by_division(raw, "paid", "2025-04-07")
    assert "Deduplicate" not in report._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in from_raw._jdf.queryExecution().analyzed().toString()
    assert_same_rows(report.collect(), from_raw.collect())
