"""A content-addressed archive of web pages in WARC records.

Payloads are stored once, under their SHA-256 digest.  The header of every
record is stored as it is written in a WARC file.  A join of the two gives the
original records back; each payload is checked against its digest on the way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.storage import Workspace, read

_RECORD_ID = "<urn:page:{}>"
_END = "\r\n"


@dataclass(frozen=True)
class Archive:
    """``headers`` (``page_id``, ``digest``, ``header``) and ``payloads`` (``digest``, ``payload``)."""

    headers: DataFrame
    payloads: DataFrame


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers carry it."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    before, after = _RECORD_ID.split("{}")
    return F.concat(F.lit(before), page_id.cast("string"), F.lit(after))


def _header(date: str) -> Column:
    """Header lines of a record, up to and with the empty line before its block."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)  # null, and so left out, if the value is null
    revisit = F.col("refers_to").isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("page_id"))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Refers-To", _record_id(F.col("refers_to"))),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2))


def write_archive(pages: DataFrame, work: Workspace, least_bytes: int = 0, captured: datetime | None = None) -> Archive:
    """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the largest ``page_id`` is a response and the others revisit it;
    records with smaller payloads are all responses.  A null ``html`` is an
    empty payload.  Repeated rows, and others that share their ``page_id``, each
    have a record; a row without one becomes a response with no record id.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    facts = work.store(rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"),
                                   base32_sha1(F.col("payload")).alias("sha1")), "facts")
    last = F.max(F.struct("page_id", "rows"))
    holders = work.store(facts.groupBy("digest", "page_id").agg(F.count("*").alias("rows")).groupBy("digest").agg(last.alias("last"))
                         .select("digest", F.col("last.page_id").alias("holder"), "last.rows"), "holders")
    refers = F.when((F.col("bytes") >= least_bytes) & (F.col("page_id") < F.col("holder")), F.col("holder"))
    headers = work.store(facts.join(holders.drop("rows"), "digest").withColumn("refers_to", refers)
                         .select("page_id", "digest", _header(date).alias("header")), "headers")

    def held(condition: str) -> DataFrame:
        kept = holders.where(condition).withColumnRenamed("digest", "held")
        same = (F.col("digest") == F.col("held")) & F.col("page_id").eqNullSafe(F.col("holder"))
        return rows.join(kept, same).select("digest", "payload")

    # Only payloads whose holder is a repeated row need a shuffle to be stored once.
    payloads = work.store(held("rows = 1").union(held("rows > 1").dropDuplicates(["digest"])), "payloads")
    return Archive(headers, payloads)


def read_archive(archive: Archive) -> DataFrame:
    """The archived records: ``page_id``, ``header``, ``payload`` and what the header and payload say.

    ``payload`` is the full payload, for revisits too.  ``payload_bytes`` and
    ``payload_digest`` are taken from the stored bytes.  The read fails if a
    payload doesn't match the digest it is stored under.
    """
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    payloads = archive.payloads.select("digest", checked.alias("payload")).select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return archive.headers.join(payloads, "digest").select(
        "page_id", "header", "payload", "payload_bytes", "payload_digest",
        field("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", _RECORD_ID.format("(-?[0-9]+)")), F.lit("")).try_cast("long").alias("refers_to"))


def export_warc(archive: Archive, folder: str) -> None:
    """Write the archive as gzip-compressed WARC files that other tools read."""
    block = F.when(F.col("record_type") == "revisit", "").otherwise(F.decode("payload", "UTF-8"))
    (read_archive(archive).select(F.concat("header", block, F.lit(_END)).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(folder))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and describe each record."""
    archive = write_archive(read(spark, tables_dir, "pages"), Workspace(spark, "warc"))
    return read_archive(archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
