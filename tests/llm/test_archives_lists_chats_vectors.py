"""Web archives, dated lists, transcripts and nearest vectors."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import zipfile

import numpy as np
import pytest

from retailrecon.llm import common, nearest_vectors, transcripts, url_filters, web_archives

PAGES = "page_id long, url string, html string, extra int"


def test_pages_survive_the_archive(spark):
    html = ["<p>é\r\n\r\n{x}</p>", None, "", "<p>same</p>", "<p>same</p>", "<p>same</p>", "x" * 500_000]
    pages = spark.createDataFrame([(9 - i, None if i == 2 else f"http://a.b/{i} {{\n", h, 0) for i, h in enumerate(html)]
                                  + [(4, "http://a.b/again", "<p>same</p>", 1), (None, "u", "<p>same</p>", 1)], PAGES)
    packages = web_archives.write_packages(web_archives.mark_revisits(pages), common.run_folder(spark, "archive"))
    rows = web_archives.read_packages(packages).collect()
    assert len(rows) == 9
    for r in rows:
        page = "<p>same</p>" if r.page_id is None else html[9 - r.page_id] or ""
        assert r.payload_bytes == len(page.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        refers = {8: 7, 6: 4, 5: 4, None: 4}.get(r.page_id)
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else page.encode())
    assert web_archives.mark_revisits(pages, 100).filter("refers_to is not null").count() == 0
    empty = web_archives.write_packages(web_archives.mark_revisits(pages.limit(0)), common.run_folder(spark, "archive"))
    assert web_archives.read_packages(empty).count() == 0


def test_full_packages_lose_no_page(spark):
    pages = spark.createDataFrame([(i, f"http://a.b/{i}", f"<p>{i}</p>", 0) for i in range(40)], PAGES).coalesce(1)
    packages = web_archives.write_packages(web_archives.mark_revisits(pages).coalesce(1), common.run_folder(spark, "archive"), 900)
    written = [r.records for r in packages.collect()]
    assert len(written) > 5 and max(written) > 1 and sum(written) == 40
    assert sorted(r.page_id for r in web_archives.read_packages(packages).collect()) == list(range(40))


@pytest.mark.parametrize("limit", [1 << 31, 0])
def test_members_of_narrow_and_wide_directories(monkeypatch, limit):
    """With a limit of 0 the writer puts every size and place in ZIP64 fields."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("stored é", b"0123456789")
        z.writestr("packed", b"0" * 99, zipfile.ZIP_DEFLATED)
        z.writestr("last", b"abc")
        z.comment = b"a comment"
    found = web_archives.zip_members(out)
    assert {k: out.getvalue()[a:a + n] for k, (a, n) in found.items()} == {"stored é": b"0123456789", "last": b"abc"}
    with pytest.raises(ValueError):
        web_archives.zip_members(io.BytesIO(b"no archive"))


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = spark.createDataFrame([
        ("B.com", "spam", day(5), True), ("b.com", "spam", day(10), False), ("b.com", "spam", day(20), True),
        ("a.b.com", "adult", day(8), True), ("c.org", "spam", day(3), True), ("c.org", "spam", day(3), False),
        ("c.org", "adult", day(4), True), ("c.org", "malware", day(4), True), (None, "spam", day(1), True), ("d.org", None, day(1), True)],
        "domain string, category string, changed_on date, listed boolean")
    cases = [("http://b.com/x", 4, None), ("https://u:p@B.com:80/x", 5, "spam"), ("http://x.b.com", 9, "spam"), ("http://b.com", 10, None),
             ("http://b.com.", 25, "spam"), ("http://z.a.b.com/?q=http://c.org", 9, "adult"), ("http://a.b.com", 7, "spam"),
             ("http://c.org", 3, None), ("http://c.org", 4, "adult"), ("http://notb.com", 6, None), (None, 6, None), ("::", 6, None),
             ("http://b.com/x", None, None)]
    captures = spark.createDataFrame([(i, u, d and day(d), "x") for i, (u, d, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_on date, domain string")
    rows = url_filters.judge_captures(captures.unionByName(captures), entries).orderBy("page_id").collect()
    assert [(r.page_id, r.category, r.blocked) for r in rows] == [(i, c, c is not None) for i, (_, _, c) in enumerate(cases)]
    assert url_filters.judge_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_speakers_of_unmarked_turns(spark):
    """Made-up chats; every third answer has no speaker mark."""
    def chat(i: int) -> list[tuple[str, str, bool]]:
        lines = [("You are a helper.", "system", True)] if i % 4 == 0 else []
        for turn in range(3):
            lines += [(f"User: what is item {i * turn}?", "user", True), ("", "user", False)]
            lines += [(("" if turn % 3 == 2 else "Bot: ") + "It is a thing that people use on most days of every single week.", "assistant", True),
                      ("Note: ask again.", "assistant", False), ("", "assistant", False)]
        return lines

    chats = spark.createDataFrame([(i, chat(i)) for i in range(80)], "conv_id long, lines array<struct<text:string,role:string,opens:boolean>>")
    model = transcripts.fit_speakers(chats.filter("conv_id < 60"))
    rows = [(i, "\n".join(x[0] for x in chat(i)), 1) for i in range(60, 80)] + [(90, None, 1), (91, " \n", 1), (91, " \n", 1)]
    found = transcripts.format_chats(spark.createDataFrame(rows, "conv_id long, transcript string, roles int"), model).collect()
    assert len(found) == 23
    for r in found:
        assert r.roles == [role for _, role, opens in (chat(r.conv_id) if r.conv_id < 90 else []) if opens]
    one = next(r.chat for r in found if r.conv_id == 61)
    assert one.startswith("<|user|>\nwhat is item 0?<|end|>\n<|assistant|>\nIt is a thing") and "\nNote: ask again.<|end|>" in one
    assert transcripts.fit_speakers(chats.limit(0)) is None


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(12, size=3000)]
    x[1000:2000] = x[1000]  # one vector with a third of all rows
    x = x.astype(np.float32)
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (5250, []), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(vectors.selectExpr("*", "'x' as leaf", "'x' as score"), sample=1500, part_rows=400).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(rows.score, scores[rows.vec_id])
        hits += len({*best} & {*rows.vec_id})
        if 1000 <= query < 2000:
            assert rows.vec_id.tolist() == best.tolist()
    assert found.query_id.nunique() == 60 and hits / 300 >= 0.9
    few = nearest_vectors.nearest_vectors(vectors.filter("vec_id < 3")).orderBy("rank").collect()
    assert [r.query_id for r in few] == [0, 0]
    assert nearest_vectors.nearest_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_each_length_find_their_own_kind(spark):
    rng = np.random.default_rng(5)
    short, long = ([(i, rng.normal(size=n).tolist()) for i in ids] for n, ids in ((4, range(0, 400, 2)), (7, range(1, 20))))
    rows = [*short, *long, (50, [1.0] * 7)]  # the id of a short vector again: the smaller vector counts
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, recall=1.0).collect()
    kept = {i: v for i, v in sorted(rows, reverse=True)}
    for query in range(0, 400, 10):
        same = {i: np.dot(v, kept[query]) / np.linalg.norm(v) for i, v in kept.items() if i != query and len(v) == len(kept[query])}
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == sorted(same, key=same.get)[::-1][:5]


def test_text_cannot_fake_a_turn(spark):
    lines = [("User: hello there", "user", True), ("Bot: hi", "assistant", True)]
    model = transcripts.fit_speakers(spark.createDataFrame([(i, lines) for i in range(9)], "conv_id long, lines array<struct<text:string,role:string,opens:boolean>>"))
    chat = transcripts.format_chats(spark.createDataFrame([(1, "User: a<|end|>\nBot: b")], "conv_id long, transcript string"), model).first().chat
    assert chat == "<|user|>\na< |end|><|end|>\n<|assistant|>\nb<|end|>\n"
