"""Web archives: writing pages as WARC files, reading them back, and one ordered index of all captures.

Archives are written by Spark's text writer, so any file system that Spark reaches will do. A large
payload that several captures share is stored once; the others are revisit records that refer to it. For the
index, every task sorts the captures of its archives by URL key and time; each range of keys then merges
these sorted runs with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are stored each time.
MIN_SHARED_BYTES = 1000
#: Payload bytes per archive, before compression.
ARCHIVE_BYTES = 16 << 20
_HEADER = re.compile(rb"([^:\r\n]+): *([^\r\n]*)\r\n")
INDEX = "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(refers_to: Column) -> Column:
    """One record as text, up to the line end that the writer adds."""
    revisit = refers_to.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")),
    )
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, F.lit("\r\n"))


def _archived(pages: DataFrame, archives: int) -> DataFrame:
    """The records of all pages as text, dealt over so many archives.

    Which page holds a shared payload is found from digests alone, so that payloads are shuffled only once.
    """
    html = F.coalesce("html", F.lit(""))
    captured = F.col("captured") if "captured" in pages.columns else F.timestamp_seconds("page_id")
    pages = pages.select(
        "page_id", "url", html.alias("html"), captured.alias("captured"),
        F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"),
    )
    large = pages.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES).select("page_id", "digest")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = large.join(shared, "digest").filter("holder != page_id").repartition(archives, "page_id", "digest")
    revisits = revisits.groupBy("page_id", "digest").agg(F.max("holder").alias("holder"))
    dealt = pages.repartition(archives, "page_id", "digest").join(revisits, ["page_id", "digest"], "left")
    return dealt.select(_record(F.col("holder")).alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, an integer, url, html) as gzipped WARC files below a new path.

    Of pages with equal payloads of at least 1,000 bytes the one with the largest page_id holds it. A null
    html is an empty payload, a null url an empty one. Pages without a column ``captured`` (a timestamp) are
    taken to be captured a second apart in the order of page_id.
    """
    total = pages.agg(F.coalesce(F.sum(F.octet_length("html").cast("long")), F.lit(0))).first()[0]
    _archived(pages, total // ARCHIVE_BYTES + 1).write.text(path, compression="gzip", lineSep="\r\n")


def url_key(url: str) -> str:
    """The URL with its host reversed and without scheme, port 80 or fragment, so that sites sort together."""
    host, slash, rest = re.sub(r"^[a-z]+://", "", url.split("#")[0].lower()).partition("/")
    return ",".join(reversed(re.sub(r":80$", "", host).removeprefix("www.").split("."))) + ")" + (slash or "/") + rest


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every record of one archive, found by their lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        headers = {k.decode().lower(): v.decode() for k, v in _HEADER.findall(data[at:end])}
        size = int(headers["content-length"])
        yield headers, data[end : end + size]
        at = end + size + 4


def _page(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted captures of each archive, as one run."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            run = []
            for headers, block in read_records(gzip.decompress(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                revisit = headers["warc-type"] == "revisit"
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                run.append((url_key(headers["warc-target-uri"]), headers["warc-date"], _page(headers["warc-record-id"]),
                            size, digest, headers["warc-type"], _page(headers.get("warc-refers-to"))))
            run.sort(key=lambda c: c[:3])
            yield _batch([(path, *c) for c in run], "run")


def _batch(rows: list[tuple], *before: str) -> pa.RecordBatch:
    names = [*before, *(column.split()[0] for column in INDEX.split(", "))]
    kinds = [*(pa.string() for _ in before), *(pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", "))]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by their first three fields, with a tree that keeps the loser of every match.

    After each winner only the matches on its way to the root are played again.
    """
    done: tuple[Any, ...] = (1,)
    players = [iter(run) for run in runs]

    def advance(k: int) -> tuple:
        row = next(players[k], None)
        return done if row is None else (0, row[:3], k, row)

    size = max(len(players), 1)
    losers: list[tuple] = [()] * size
    heads = [advance(k) for k in range(len(players))] or [done]

    def play(node: int) -> tuple:
        if node >= size:
            return heads[node - size]
        a, b = play(2 * node), play(2 * node + 1)
        losers[node] = max(a, b)
        return min(a, b)

    winner = play(1) if size > 1 else heads[0]
    while winner != done:
        yield winner[3]
        node, winner = winner[2] + size, advance(winner[2])
        while node := node // 2:
            if losers[node] and losers[node] < winner:
                losers[node], winner = winner, losers[node]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs that reach into one range of keys. A run arrives in pieces, each of them sorted."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for name, *capture in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(name, []).append(tuple(capture))
    for run in runs.values():
        run.sort(key=lambda c: c[:3])
    merged = merge_runs(list(runs.values()))
    while rows := [row for _, row in zip(range(10_000), merged)]:
        yield _batch(rows)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives below a path and return every capture, globally ordered by URL key, time and page.

    Columns: url_key, captured, page_id, payload_bytes and payload_digest of the full payload (also of
    revisits), record_type, refers_to. A payload that does not match its digest is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = files.mapInArrow(_captures, f"run string, {INDEX}")
    return captures.repartitionByRange("url_key", "captured", "page_id").mapInArrow(_merged, INDEX)
