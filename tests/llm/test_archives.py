import hashlib
import random

from pyspark.sql import functions as F

from ledgerloom.llm.archives import archive_pages, merge_runs, page_of, record_id, url_key


def test_loser_tree_merges_any_number_of_runs():
    rnd = random.Random(1)
    for k in range(12):
        runs = [sorted(rnd.randint(0, 9) for _ in range(rnd.randint(0, 8))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_record_ids_and_url_keys():
    for page in (None, 0, 7, -7, 2 ** 63 - 1, -2 ** 63):
        assert page_of(record_id(page)) == page
    assert url_key("http://News.Example.com/a?b=1#c") == "com,example,news)/a?b=1"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


def test_archives_come_back_with_revisits_in_url_order(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 20
    rows = [(5, "http://b.org/", long), (2, "http://a.org/x", long), (9, "http://b.org/", long), (3, None, None),
            (4, "http://a.org/x", "short"), (6, "http://a.org/\r\nX: y", "short"), (4, "http://a.org/x", "short"),
            (None, "http://c.org/é", long), (-1, "http://a.org/x", "x" * 100), (8, "", "x" * 100), (10, "u", "y" * 99), (11, "u", "y" * 99)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = archive_pages(pages, f"file://{tmp_path}/w", F.timestamp_seconds(F.abs("page_id"))).collect()
    first = {long: 2, "x" * 100: -1}
    want = [(p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
             *(("revisit", first[h]) if h in first and first[h] != p else ("response", None))) for p, _, h in rows]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([(r[2], *r[4:8]) for r in got], key=key) == sorted(want, key=key)
    order = [(r["url_key"], r["captured"], r["page_id"] or 0) for r in got]
    assert order == sorted(order)
    assert archive_pages(pages.limit(0), f"file://{tmp_path}/none", F.lit(None)).count() == 0
