"""Web archives: writing captures as WARC files, reading them, and one global index.

Archives are written and read with Spark's own text format, one gzip-compressed
WARC file per task, so they can lie in any store that Spark reaches. A payload
already archived becomes a revisit record that refers to the response record.

The index is merged externally: every archive gives a run of captures sorted by
URL key and time; the runs are stored, dealt out by key ranges, and each range
merges its pieces with a loser tree. The ranges in order are the capture
history of all URLs. A URL with very many captures is split by time.

Edge cases: a NULL payload is archived as an empty one, a NULL URL as an absent
target. Captures with the same URL and time are ordered by record id. Payloads
under ``MIN_REVISIT`` bytes are always stored whole. Record ids must be unique
and not NULL. An empty table gives an empty archive and index.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.operators.materialize import checkpointed
from linecap.session import run_folder

MIN_REVISIT = 1000
END = "\r\n"
INDEX = "url string, captured_at string, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Captures (``record_id``, ``url``, ``captured_at``, ``payload``) with payload size
    and digest; of equal payloads the largest record id is the response and
    ``refers_to`` of the others names it."""
    body = F.coalesce(F.col("payload"), F.lit(""))
    sized = captures.withColumns({"payload_bytes": F.octet_length(body), "payload_digest": F.sha1(body.cast("binary"))})
    large = sized.where(F.col("payload_bytes") >= MIN_REVISIT)
    repeated = large.groupBy("payload_digest").agg(F.max("record_id").alias("_response"), F.count("*").alias("_n")).where("_n > 1")
    known = checkpointed(repeated.select("payload_digest", "_response"))
    df = sized.join(known, "payload_digest", "left")
    return df.withColumn("refers_to", F.when(F.col("_response") != F.col("record_id"), F.col("_response"))).drop("_response")


def _urn(record: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.col(record).cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, absent for NULL; line ends inside a value are percent-encoded."""
    plain = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), plain)


def warc_records(captures: DataFrame) -> DataFrame:
    """One WARC record per marked capture as a text ``value`` without its last line feed."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("payload_bytes").cast("string"), F.lit(END + END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.coalesce("payload", F.lit(""))))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    head = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn("record_id")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.when(revisit, _urn("refers_to"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        _field("Content-Length", size.cast("string")),
    )
    return captures.select(F.concat(head, F.lit(END + END), block, F.lit(END + "\r")).alias("value"))


def write_archives(captures: DataFrame, folder: str) -> None:
    warc_records(mark_revisits(captures)).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record; blocks are taken by their length."""
    for line in lines:
        if line == b"\r":
            continue
        head = {}
        while (line := next(lines)) != b"\r":
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        left, block = int(head["content-length"]), []
        while left > 0:
            block.append((next(lines) + b"\n")[:left])
            left -= len(block[-1])
        yield head, b"".join(block)


def _named(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:capture:").removesuffix(">") if urn else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One index row per record of the archives in ``folder``; the size and digest of
    a response are taken from its payload, those of a revisit from its header."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for head, block in _records(x.as_py() for b in batches for x in b.column(0)):
            http, _, payload = block.partition(b"\r\n\r\n")
            whole = head["warc-type"] == "response"
            rows.append(
                {
                    "url": head.get("warc-target-uri"),
                    "captured_at": head.get("warc-date"),
                    "record_id": _named(head["warc-record-id"]),
                    "record_type": head["warc-type"],
                    "refers_to": _named(head.get("warc-refers-to")),
                    "payload_bytes": len(payload) if whole else int(http.rpartition(b":")[2]),
                    "payload_digest": hashlib.sha1(payload).hexdigest() if whole else head["warc-payload-digest"].removeprefix("sha1:"),
                }
            )
            if len(rows) == 5000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    names = [f.split() for f in INDEX.split(", ")]
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in names])
    lines = spark.read.option("lineSep", "\n").schema("value string").text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(read, INDEX)


def url_key(url: Column) -> Column:
    """Sortable form of a URL: host names from the top down, then the path."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(plain, F.length(host) + 1))


class LoserTree:
    """Merges sorted lists. Every inner node keeps the loser of its last match, so
    the next row costs one match per level."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.rows = [next(r, None) for r in self.runs]
        n = len(runs)
        winners = [-1] * n + list(range(n))
        self.losers = [-1] * n
        for node in range(n - 1, 0, -1):
            winners[node], self.losers[node] = self._match(winners[2 * node], winners[2 * node + 1])
        self.first = winners[1] if n > 1 else 0

    def _match(self, a: int, b: int) -> tuple[int, int]:
        x, y = self.rows[a], self.rows[b]
        return (a, b) if y is None or x is not None and x <= y else (b, a)

    def __iter__(self) -> Iterator[tuple]:
        while self.rows and (row := self.rows[self.first]) is not None:
            yield row
            at = self.first
            self.rows[at] = next(self.runs[at], None)
            node = (at + len(self.rows)) // 2
            while node:
                at, self.losers[node] = self._match(at, self.losers[node])
                node //= 2
            self.first = at


def merged_index(index: DataFrame) -> DataFrame:
    """Captures of all archives in global order of URL key, time and record id."""
    order = ["url_key", "captured_at", "record_id"]
    keyed = index.withColumns({"url_key": url_key(F.col("url")), "captured_at": F.coalesce("captured_at", F.lit("")), "run": F.spark_partition_id()})
    runs = checkpointed(keyed.select(*order, "run", *[c for c in index.columns if c not in order]).sortWithinPartitions(*order))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = defaultdict(list)
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                pieces[row[3]].append(row)
        for piece in pieces.values():
            piece.sort(key=lambda r: r[:3])
        rows = []
        for row in LoserTree(list(pieces.values())) if pieces else ():
            rows.append(row)
            if len(rows) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return runs.repartitionByRange(*order).mapInArrow(merge, runs.schema).drop("run")


def capture_history(captures: DataFrame) -> DataFrame:
    """Archive captures in a new folder, read the archives back and merge their index."""
    folder = run_folder(captures.sparkSession, "archives")
    write_archives(captures, folder)
    return merged_index(read_archives(captures.sparkSession, folder))
