"""Write web pages as WARC archives, read them back, and index their captures in order.

Archives are written by Spark's text writer, whose line separator is the blank line that ends a WARC
record; so they land wherever Spark can write, as gzip files. Equal payloads are stored once: the page
with the largest id is the response, the others are revisits that refer to it.

The index is merged as an external sort would. Reading an archive gives a run of captures, sorted by
URL key and time. Runs are cut at common bounds, and a tournament of losers merges all runs of a
range into one; ranges follow each other, so the whole index is ordered. Bounds run over key, time
and page, so the captures of one busy URL may spread over several ranges.

A null html is an empty payload; a null url has an empty key. Pages are captured one second apart in
the order of their ids unless a column gives the time. Every row gives one record: rows that repeat an id do
so too, and a page without an id has a record without one, captured first, that no other refers to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gemrec.session import run_dir

END = "\r\n\r\n"
#: Payload that a file should hold on average at most, in bytes.
FILE_BYTES = 32 << 20
#: Compressed archives whose captures one task merges, in bytes; this bounds what it holds.
RANGE_BYTES = 16 << 20
FIRST_CAPTURE = "2024-01-01 00:00:00"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from the top domain down, then the path, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").strip().lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else parts.geturl()


def digest(payload: bytes) -> str:
    """Base-32 SHA-1 of a payload, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(name: str, value: Column) -> Column:
    """One header line, without line breaks in its value; absent where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def records(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """One WARC record for each page, as text without the closing blank line."""
    time = captured if captured is not None else F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.coalesce("page_id", F.lit(0)))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    rows = rows.withColumn("hash", F.sha1("html"))
    hashes = rows.select("page_id", "hash", F.octet_length("html").alias("bytes")).distinct()
    last = hashes.groupBy("hash", "bytes").agg(F.max("page_id").alias("response"))
    marked = hashes.join(last, ["hash", "bytes"]).select(F.col("page_id").alias("__page"), F.col("hash").alias("__hash"), "response")
    both = rows.join(marked, F.col("page_id").eqNullSafe(F.col("__page")) & (F.col("hash") == F.col("__hash")))
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    text = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", name),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("date")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1-hex:"), F.col("hash"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("response"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header("Payload-Length", F.octet_length("html")),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    return both.select(text.alias("value"))


def write(pages: DataFrame, path: str, captured: Column | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files below a new folder."""
    count, size = pages.agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    most = max(1, count * FILE_BYTES // max(1, size or 0))
    writer = records(pages, captured).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", most).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an uncompressed archive."""
    at, end = 0, END.encode()
    while at < len(archive):
        stop = archive.index(end, at)
        fields = dict(line.split(": ", 1) for line in archive[at:stop].decode().split("\r\n")[1:])
        at = stop + len(end)
        stop = at + int(fields["Content-Length"])
        yield fields, archive[at:stop]
        if archive[stop : stop + len(end)] != end:
            raise ValueError("a WARC record does not end where its Content-Length says")
        at = stop + len(end)


def page_of(name: str | None) -> int | None:
    """The page id in a record's name, if it has one."""
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def place(capture: tuple) -> tuple:
    """What captures are ordered by: URL key, time and page, null first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive as one run, sorted by URL key, time and page."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = []
            for fields, payload in parse(zlib.decompress(content.as_py(), 31)):
                page, refers = page_of(fields["WARC-Record-ID"]), page_of(fields.get("WARC-Refers-To"))
                stored = base64.b32encode(bytes.fromhex(fields["WARC-Payload-Digest"].removeprefix("sha1-hex:"))).decode()
                if refers is None and digest(payload) != stored:
                    raise ValueError(f"the payload of page {page} does not match its digest")
                url = fields.get("WARC-Target-URI")
                rows.append((url_key(url), fields["WARC-Date"], page, url, int(fields["Payload-Length"]), stored, fields["WARC-Type"], refers))
            rows.sort(key=place)
            names = ["url_key", "captured", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([path] * len(rows), pa.string())], names=[*names, "run"])


def merge(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each item costs one comparison a level."""
    last = (1,)
    heads = [(0, x) if (x := next(run, None)) is not None else last for run in runs]
    size = len(runs)
    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if size else 0
    while size and heads[winner] is not last:
        yield heads[winner][1]
        item = next(runs[winner], None)
        heads[winner] = last if item is None else (0, item)
        node = (winner + size) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of the index."""
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    keys = list(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured", "page_id"))))
    runs: dict[str, list] = {}
    for row, run in enumerate(table.column("run").to_pylist()):
        runs.setdefault(run, []).append((place(keys[row]), row))
    # Runs come as they were sorted, unless a shuffle block was late; sorting them costs one look at each row.
    order = [row for _, row in merge([iter(sorted(run)) for run in runs.values()])]
    yield from table.drop(["run"]).take(pa.array(order, pa.int64())).to_batches()


def files_of(spark: SparkSession, path: str) -> DataFrame:
    """The archive files below ``path``; their content is only read where it is selected."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives below ``path``, ordered by URL key, time and page."""
    files = files_of(spark, path).select("path", "content")
    schema = "url_key string, captured string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    found, size = files.mapInArrow(captures, f"{schema}, run string"), files_of(spark, path).agg(F.sum("length")).first()[0]
    return found.repartitionByRange(max(1, -(-(size or 0) // RANGE_BYTES)), "url_key", "captured", "page_id").mapInArrow(merge_range, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return their captures in order."""
    path = run_dir(spark, "warc")
    write(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
