"""Web archives: write pages as WARC records, read them back and reassemble segments."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.joins import join_small
from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import small_batches, stage_table
from tickwise.session import new_work_dir
from tickwise.sources.tables import read_table

VERSION = b"WARC/1.1"
# Blocks over this many bytes are split into a first record and continuation records.
SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def encode_chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a payload.

    A chunk also ends inside every ``WARC/1.1`` of the payload, so that the archive holds
    these bytes at the start of records alone and can be split there.
    """
    cuts = {m.start() + 5 for m in re.finditer(re.escape(VERSION), payload)} | {*range(0, len(payload), chunk_bytes)}
    places = [*sorted(cuts), len(payload)]
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(places, places[1:])]
    return b"".join([*parts, b"0\r\n\r\n"])


def decode_chunked(framed: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is broken or unfinished."""
    out, at = [], 0
    while (line := framed.find(b"\r\n", at)) > 0:
        size = framed[at:line].split(b";")[0].strip()
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        n, at = int(size, 16), line + 2
        if not n:
            return b"".join(out)
        if framed[at + n:at + n + 2] != b"\r\n":
            return None
        out.append(framed[at:at + n])
        at += n + 2
    return None


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    fives = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(digits, i * 5 + 1, F.lit(5)), 16, 10).cast("int"))
    letters = F.transform(fives, lambda v: F.concat(*[
        F.substring(F.lit(BASE32), F.shiftright(v, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]))
    return F.array_join(letters, "")


def recode(df: DataFrame, column: str, function) -> DataFrame:
    """``df`` with ``function`` (bytes to bytes or None) applied to a binary column."""
    place = df.columns.index(column)

    def run(batches):
        for batch in batches:
            new = pa.array([None if v is None else function(v) for v in batch.column(place).to_pylist()], pa.binary())
            yield batch.set_column(place, batch.schema.field(place), new)

    return df.mapInArrow(run, df.schema)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
                  compression: str = "none") -> None:
    """Write one WARC record per page to archive files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is stored as ``response`` and the others as ``revisit`` records that refer
    to it; shorter payloads are always stored. Bodies use chunked transfer framing; long
    blocks are split into segments. A NULL html is an empty payload, a NULL url an empty
    address. Every row gets a record: one whose id is NULL or repeated is told apart by a
    number in its record id (``page_of`` reads the page's id from it). Of equal payloads with
    one id, any may be the response. Other columns are ignored.

    Spark writes each record with the two line ends
    that close it, so any storage Spark can write to will do. With ``compression="gzip"`` the files take
    less room, and each is read by one task.
    """
    small_batches(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("key"), F.monotonically_increasing_id().alias("row"),
                        F.col(url_col).alias("url"), payload.alias("body"))
    repeated = pages.groupBy(F.col(id_col).alias("key")).count().where("count > 1").select("key", F.lit(True).alias("repeated"))
    rows = join_small(rows, repeated, "key", "left")
    name = F.coalesce(F.col("key").cast("string"), F.lit(""))
    numbered = F.concat(name, F.lit(":row:"), F.col("row").cast("string"))
    rows = spread_for_cpu(rows.withColumn("id", F.when(F.col("key").isNull() | F.col("repeated"), numbered).otherwise(name)))
    rows = rows.withColumns({"digest": base32_sha1(F.col("body")), "bytes": F.octet_length("body").cast("long")})
    first = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest", "bytes").agg(
        F.min(F.struct(F.col("key").isNull(), "key", "id")).alias("least"), F.count("*").alias("copies")).where("copies > 1").select(
            "digest", F.col("least.id").alias("first"))
    rows = rows.join(first, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("first") != F.col("id")) & (F.col("bytes") >= min_revisit_bytes), F.lit(False)))
    rows = recode(rows.withColumn("body", F.when(~F.col("revisit"), F.col("body"))), "body", encode_chunked)

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    text = lambda s: F.lit(s)
    record = lambda key: F.concat(text("<urn:page:"), key.cast("string"), text(">"))
    # Addresses keep no line ends and cannot hold the bytes that start a record.
    url = F.replace(F.regexp_replace(F.coalesce("url", text("")), r"[\x00-\x20\x7f]", "%20"), text("WARC/"), text("WARC%2F"))
    http = F.concat(text("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"),
                    F.when(F.col("revisit"), text("")).otherwise(text("Transfer-Encoding: chunked\r\n")), text("\r\n"))
    rows = rows.withColumn("block", F.concat(http.cast("binary"), F.coalesce("body", F.lit(b""))))
    rows = rows.withColumn("total", F.octet_length("block")).withColumn(
        "parts", F.greatest(F.lit(1), F.ceil(F.col("total") / segment_bytes)).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("parts"))).alias("part"))
    part = F.substring("block", (F.col("part") - 1) * segment_bytes + 1, F.lit(segment_bytes))
    split, head = F.col("parts") > 1, F.col("part") == 1
    origin = record(F.col("id"))
    header = F.concat(
        text(VERSION.decode() + "\r\n"),
        line("WARC-Type", F.when(~head, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(head, origin).otherwise(
            F.concat(text("<urn:page:"), F.col("id"), text(":"), F.col("part").cast("string"), text(">")))),
        line("WARC-Date", text(ARCHIVE_DATE)),
        line("WARC-Target-URI", url),
        F.when(head, line("WARC-Payload-Digest", F.concat(text("sha1:"), "digest"))).otherwise(text("")),
        F.when(head & F.col("revisit"), F.concat(
            line("WARC-Refers-To", record(F.col("first"))),
            line("WARC-Profile", text("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(text("")),
        F.when(split, line("WARC-Segment-Number", F.col("part").cast("string"))).otherwise(text("")),
        F.when(~head, line("WARC-Segment-Origin-ID", origin)).otherwise(text("")),
        F.when(~head & (F.col("part") == F.col("parts")), line("WARC-Segment-Total-Length", F.col("total").cast("string"))).otherwise(text("")),
        line("Content-Type", text("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(part).cast("string")),
        text("\r\n"))
    rows.select(F.concat(header.cast("binary"), part).cast("string").alias("value")).write.text(path, compression, lineSep="\r\n\r\n")


RECORD = ("record_id string, record_type string, url string, payload_digest string, refers_to string, "
          "origin string, segment int, total long, block binary")


def parse_record(raw: bytes) -> dict | None:
    """Headers and block of one record without its version line; None if it is no record.

    A block shorter than its declared length is None.
    """
    end = raw.find(b"\r\n\r\n")
    if end < 0:
        return None
    lines = (h.partition(":") for h in raw[:end].decode("utf-8", "replace").split("\r\n"))
    head = {name.strip().lower(): value.strip() for name, _, value in lines}
    length, number = int(head.get("content-length", 0)), lambda name: int(head[name]) if name in head else None
    return {
        "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"), "url": head.get("warc-target-uri"),
        "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "refers_to": head.get("warc-refers-to"), "origin": head.get("warc-segment-origin-id"),
        "segment": number("warc-segment-number"), "total": number("warc-segment-total-length"),
        "block": raw[end + 4:end + 4 + length] if len(raw) >= end + 4 + length else None,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``, segments apart.

    Files are split between tasks at record starts, whatever their size.
    """
    small_batches(spark)
    raw = spark.read.text(path, lineSep=VERSION.decode() + "\r\n").select(F.col("value").cast("binary").alias("raw"))

    def run(batches):
        schema = None
        for batch in batches:
            rows = [r for v in batch.column(0).to_pylist() if (r := parse_record(v))]
            schema = schema or pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                                          ("payload_digest", pa.string()), ("refers_to", pa.string()), ("origin", pa.string()),
                                          ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return raw.mapInArrow(run, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: continuation records joined to the record they continue.

    Segments are grouped by the id of their first record, put in order of their numbers,
    and accepted if the numbers have no gap and the joined length is the one the last
    segment states; otherwise the block is NULL. A segment stored twice counts once.
    Only segmented records are shuffled.
    """
    whole = records.where("segment IS NULL").select("record_id", "record_type", "url", "payload_digest", "refers_to", "block")
    piece = F.struct("segment", "block", "total")
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("record_type", "url", "payload_digest", "refers_to")],
        F.array_sort(F.collect_set(piece)).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), "")
    complete = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (
        F.element_at("parts", -1)["total"] == F.length(joined) / 2) & F.forall("parts", lambda p: p["block"].isNotNull())
    return whole.union(parts.select("record_id", "record_type", "url", "payload_digest", "refers_to",
                                    F.when(complete, F.unhex(joined)).alias("block")))


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, out of its transfer framing."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return decode_chunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, url, payload_digest, refers_to, payload`` of every whole record.

    The payload of a revisit is empty (its response holds it); that of a damaged or
    incomplete record is NULL.
    """
    whole = reassemble(read_records(spark, path))
    return recode(whole, "block", http_payload).withColumnRenamed("block", "payload")


def page_of(record: str) -> Column:
    """The page id, a whole number, in a record id; NULL if the page had none."""
    return F.nullif(F.regexp_extract(record, r"^<urn:page:(-?\d*)(:row:\d+)?>$", 1), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and report each page's payload and record."""
    path = new_work_dir(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path, compression="gzip")
    read = stage_table(read_archive(spark, path).select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to"), "warc-payloads")
    stored = read.where("refers_to IS NULL")
    origin = stored.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = read.where("refers_to IS NOT NULL").select("record_id", "record_type", "refers_to").join(origin, "refers_to", "left")
    return stored.union(revisits.select(stored.columns)).select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))
