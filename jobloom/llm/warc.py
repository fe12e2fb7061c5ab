"""Writing web pages as WARC archives and reading them back.

Pages are stored as HTTP responses in chunked transfer framing. A response
longer than a segment continues in further records. A page whose content an
earlier page has too becomes a revisit record without content.

Archives are plain (gzipped) WARC/1.1 files, written and read by Spark's text
source with the record boundary as the line separator, so they may lie
wherever Spark can write. Reading groups continuation records by their origin,
orders them by segment number, checks the total length and undoes the framing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.joins import group_apart
from jobloom.session import ship_package, stored

VERSION = "WARC/1.1"
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
_END = "\r\n\r\n"
_MARK = f"{VERSION}\r\n".encode()
_HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(payload: bytes) -> bytes:
    """Frame a payload in chunks. A chunk also ends inside every record mark.

    So the mark that parts records can't occur in what is written.
    """
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    cuts |= {m.start() + len(_MARK) // 2 for m in re.finditer(re.escape(_MARK), payload)}
    places = sorted(cuts)
    chunks = [b"%x\r\n%b\r\n" % (end - start, payload[start:end])
              for start, end in zip(places, places[1:])]
    return b"".join([*chunks, b"0\r\n\r\n"])


def dechunked(body: bytes) -> bytes | None:
    """Undo chunked framing; None if it is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]{1,15}", size):
            return None
        at, n = line + 2, int(size, 16)
        if n == 0:
            return b"".join(parts)
        if body[at + n:at + n + 2] != b"\r\n":
            return None
        parts.append(body[at:at + n])
        at += n + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"%b%bContent-Length: %d\r\n\r\n%b" % (_MARK, head.encode(), len(block), block)


def _records(row: dict, run: uuid.UUID, date: str, segment_bytes: int) -> Iterator[bytes]:
    name = lambda part: f"<urn:uuid:{uuid.uuid5(run, f'{row['number']}/{part}')}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name(1), "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", row["url"] or "urn:unknown"),
              "WARC-Payload-Digest": f"sha1:{row['digest']}", "Page-Id": row["page_id"]}
    if row["revisit"]:
        yield _record(fields | {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/"
                                "warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = _HTTP + chunked(row["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields | {"Content-Type": "application/http; msgtype=response"}, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        head = fields if number == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": name(number), "WARC-Date": date,
            "WARC-Segment-Origin-ID": name(1)}
        yield _record(head | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length":
                              len(block) if number == len(starts) else None},
                      block[start:start + segment_bytes])


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url",
                  html: str = "html", least_revisit_bytes: int = 0,
                  segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` (and its continuations) to a new folder.

    Of pages with equal content, those with the smallest id are responses and
    the others revisits, from ``least_revisit_bytes`` on. NULL content is
    empty. A NULL id comes after all others. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    copies = stored(rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("digest", "first"), "equal-pages")
    later = F.col("first").isNotNull() & F.coalesce(F.col("page_id") > F.col("first"), F.lit(True))
    typed = (rows.withColumn("number", F.monotonically_increasing_id())
             .join(copies, "digest", "left").withColumn("revisit", later))
    run, date = uuid.uuid4(), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [r for row in batch.to_pylist() for r in _records(row, run, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    (typed.select("number", F.col("page_id").cast("string").alias("page_id"), "url", "digest",
                  "revisit", F.when(~F.col("revisit"), F.col("payload")).alias("payload"))
     .mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


_FIELDS = {"type": "WARC-Type", "record_id": "WARC-Record-ID", "url": "WARC-Target-URI",
           "page_id": "Page-Id", "digest": "WARC-Payload-Digest",
           "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number",
           "total": "WARC-Segment-Total-Length", "size": "Content-Length"}


def _parsed(records: DataFrame) -> DataFrame:
    """Named header fields and the block of raw records."""
    end = F.locate(_END, F.col("value"))
    head = F.concat(F.lit("\r\n"), F.substring_index("value", _END, 1), F.lit("\r\n"))
    fields = [F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r]*)\r\n", 1),
                       F.lit("")).alias(column) for column, name in _FIELDS.items()]
    start = F.octet_length(F.substring_index("value", _END, 1)) + len(_END) + 1
    return (records.where(end > 0).select("value", head.alias("head"), start.alias("start"))
            .select(*fields, "value", "start")
            .withColumn("size", F.col("size").cast("int"))
            .withColumn("block", F.substring(F.col("value").cast("binary"), F.col("start"),
                                             F.col("size")))
            .drop("value", "start"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of WARC/1.1 archives, put together from their segments.

    Returns ``type``, ``record_id``, ``url``, ``page_id``, ``digest`` (as
    declared), ``payload`` (binary, without HTTP header and framing) and
    ``intact``: all segments are there, lengths agree and the framing is sound.
    """
    ship_package(spark)
    raw = spark.read.option("lineSep", f"{_END}{VERSION}\r\n").text(path)
    divided = F.substring_index("value", _END, 1).contains("WARC-Segment-Number")
    whole = _parsed(raw.where(~divided)).select(
        "type", "record_id", "url", "page_id", "digest", F.array("block").alias("blocks"),
        (F.length("block") == F.col("size")).alias("complete"))
    parts = _parsed(raw.where(divided)).withColumn("segment", F.col("segment").cast("int"))
    of_first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
                for c in ("type", "url", "page_id", "digest")]
    joined = (parts.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *of_first, F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max(F.col("total").cast("long")).alias("total"), F.sum(F.length("block")).alias("length"),
        F.max("segment").alias("last"))
        .select("type", "record_id", "url", "page_id", "digest", F.col("parts.block").alias("blocks"),
                F.coalesce((F.col("total") == F.col("length"))
                           & (F.col("last") == F.size("parts")), F.lit(False)).alias("complete")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, intact = [], []
            for blocks, complete in zip(batch["blocks"], batch["complete"]):
                head, _, body = b"".join(blocks.as_py()).partition(b"\r\n\r\n")
                if re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked", head):
                    body = dechunked(body)
                payloads.append(body)
                intact.append(complete.as_py() and body is not None)
            names = ["type", "record_id", "url", "page_id", "digest"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(payloads, pa.binary()),
                 pa.array(intact, pa.bool_())], [*names, "payload", "intact"])

    return whole.unionByName(joined).mapInArrow(
        decode, "type string, record_id string, url string, page_id string, digest string, "
                "payload binary, intact boolean")


def list_captures(records: DataFrame) -> DataFrame:
    """Every capture of an archive, revisits resolved by their payload digest.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page that holds a revisit's content) and ``intact``. The
    digest of a response is computed from its content, and must be as declared.
    A revisit whose content isn't in the archive has NULL bytes and isn't intact.
    """
    found = stored(records.where(F.col("type").isin("response", "revisit")).select(
        F.col("page_id").cast("long").alias("page_id"), "type",
        F.regexp_replace("digest", "^sha1:", "").alias("declared"),
        F.when(F.col("type") == "response", base32_sha1(F.col("payload"))).alias("computed"),
        F.length("payload").cast("long").alias("bytes"), "intact"), "captures")
    responses = found.where(F.col("type") == "response")
    contents = group_apart(
        responses.select(F.col("computed").alias("declared"), "page_id", "bytes"), ["declared"],
        F.min("page_id").alias("refers_to"), F.max("bytes").alias("payload_bytes"))
    return responses.select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("computed").alias("payload_digest"),
        F.col("type").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
        (F.col("intact") & (F.col("computed") == F.col("declared"))).alias("intact")).unionByName(
        found.where(F.col("type") == "revisit").join(contents, "declared", "left").select(
            "page_id", "payload_bytes", F.col("declared").alias("payload_digest"),
            F.col("type").alias("record_type"), "refers_to",
            F.col("payload_bytes").isNotNull().alias("intact")))
