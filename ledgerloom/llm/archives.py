"""Web archives of page captures, and their index in URL order.

Captures are written as gzipped WARC records; a payload seen before becomes a
revisit record without a body.  Reading an archive back gives a run of
captures sorted by URL key and time.  The runs are cut into key ranges, and a
loser tree merges all runs of a range, so the ranges together list every
URL's history in order.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .files import attempt_file, open_input, open_output

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured timestamp, page_id long, url string, payload_bytes long, "
           "payload_digest string, record_type string, refers_to long, file string")
_ARROW = {"string": pa.string(), "long": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}
#: The upper half of a record's UUID: a page with an id, and one without.
_PAGE, _NO_PAGE = 0x6C6C_7061_6765_8001 << 64, 0x6C6C_7061_6765_8002 << 64


def record_id(page_id: int | None) -> str:
    low = (page_id or 0) & (1 << 64) - 1
    return f"<{uuid.UUID(int=(_NO_PAGE if page_id is None else _PAGE) | low).urn}>"


def page_of(record: str | None) -> int | None:
    """The page id inside a record id."""
    if not record:
        return None
    value = uuid.UUID(record.strip("<>")).int
    low = value & (1 << 64) - 1
    return None if value >> 64 << 64 == _NO_PAGE else low - (low >> 63 << 64)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a site's pages sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url or ""
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def warc_record(page_id, url, captured: datetime, payload: bytes, digest: str, first, first_url) -> bytes:
    """One record; a revisit of page ``first`` if that is given."""
    body = b"" if first is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = lambda u: quote(u, safe="!#$%&'()*+,/:;=?@[]~")
    head = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": record_id(page_id),
        "WARC-Date": captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": None if url is None else uri(url), "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if first is None else record_id(first),
        "WARC-Refers-To-Target-URI": None if first is None or first_url is None else uri(first_url),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + body + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of every record of an archive."""
    def headers() -> dict[str, str]:
        found = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    while stream.readline():
        record = headers()
        http, _, payload = stream.read(int(record["content-length"])).partition(b"\r\n\r\n")
        stream.read(4)
        lines = (x.partition(":") for x in http.decode().split("\r\n")[1:])
        yield record, {k.lower(): v.strip() for k, _, v in lines}, payload


def merge_runs(runs: list[Iterable]) -> Iterator:
    """The items of all sorted ``runs`` in order, by a tree of losers.

    Every inner node keeps the run that lost there; the overall winner is
    replaced by its run's next item, which plays only the nodes on its path.
    """
    class End:
        def __lt__(self, other):
            return False

    end, k = End(), max(1, len(runs))
    sources = [iter(r) for r in runs] or [iter(())]
    heads = [next(s, end) for s in sources]
    beats = lambda a, b: heads[b] is end or heads[a] is not end and heads[a] < heads[b]
    losers = [0] * k
    best = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = best[2 * node], best[2 * node + 1]
        best[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = best[1] if k > 1 else 0
    while heads[winner] is not end:
        yield heads[winner]
        heads[winner] = next(sources[winner], end)
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def write_archives(pages: DataFrame, folder: str, captured: Column, page_id: str = "page_id",
                   url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write a WARC record per page; returns the archives as ``file`` and ``records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is a response and the others revisit it.  A null payload is
    empty; a null capture time is 1970-01-01.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(captured.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias("captured"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    rows = (rows.join(first, "digest", "left")
            .withColumn("first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))
            .select("page_id", "url", F.col("captured").cast("double").alias("seconds"), "html", "digest", "first", "first_url"))

    def run(batches):
        path, out, n = attempt_file(f"{folder}/archives", ".warc.gz"), None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                for page, address, seconds, text, digest, *seen in zip(
                        *(c.to_pylist() for c in batch.slice(at, 200).columns), strict=True):
                    out, n = out or open_output(path), n + 1
                    when = datetime.fromtimestamp(seconds, timezone.utc)
                    gz = zlib.compressobj(3, wbits=31)
                    out.write(gz.compress(warc_record(page, address, when, text.encode(), digest, *seen)) + gz.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["file", "records"])

    rows.mapInArrow(run, "file string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("file string, records long").parquet(f"{folder}/files")


def capture_runs(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every archive's captures, sorted by URL key, time and page.

    Payload sizes and digests of responses are taken from the payloads, those
    of revisits from their headers.
    """
    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = []
                with open_input(path) as handle, gzip.open(handle) as stream:
                    for record, http, payload in read_records(stream):
                        seen = record["warc-type"] == "revisit"
                        digest = record["warc-payload-digest"].partition(":")[2] if seen else hashlib.sha256(payload).hexdigest()
                        found.append((
                            url_key(record.get("warc-target-uri")), datetime.fromisoformat(record["warc-date"]),
                            page_of(record["warc-record-id"]), record.get("warc-target-uri"),
                            int(http["content-length"]) if seen else len(payload), digest, record["warc-type"],
                            page_of(record.get("warc-refers-to")), path))
                found.sort(key=_order)
                yield from _batches(found)

    return files.select("file").repartition(shuffle_partitions(spark), "file").mapInArrow(run, CAPTURE)


def merge_captures(runs: DataFrame, captures: int, slice_rows: int = 250_000) -> DataFrame:
    """All captures in order of URL key, time and page, in ranges of about ``slice_rows``."""
    ranges = max(shuffle_partitions(runs.sparkSession), math.ceil(captures / slice_rows))
    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "page_id")

    def run(batches):
        held = defaultdict(list)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held[row[-1]].append((_order(row), row))
        for part in held.values():
            part.sort(key=lambda x: x[0])  # in order already, unless a block of the run came early
        yield from _batches(row for _, row in merge_runs(list(held.values())))

    return dealt.mapInArrow(run, CAPTURE)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0, row[5], row[6], row[7] or 0


def _batches(rows: Iterable[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, CAPTURE.split(", "))])
    rows = iter(rows)
    while held := list(islice(rows, size)):
        columns = zip(zip(*held, strict=True), schema, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=schema)


def archive_pages(pages: DataFrame, folder: str, captured: Column) -> DataFrame:
    """Write ``pages`` as archives, read these back and list every URL's captures in order."""
    files = write_archives(pages, folder, captured)
    captures = files.agg(F.sum("records")).first()[0] or 0
    return merge_captures(capture_runs(pages.sparkSession, files), captures)
