"""A content-addressed WARC archive of web pages.

Payload bytes are stored once, under their SHA-256. Record headers are stored on
their own, byte for byte, each with the address of its payload. Joining the two
gives back the original records; every payload is hashed again when it is read.
Both tables are Parquet files under one folder. ``export_warc`` writes plain WARC
files for other tools.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm.components import stored

# A smaller payload repeats in full: a revisit record would save nothing.
REVISIT_BYTES = 1000
NEW_LINE = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("unknown")), F.lit(">"))


def _header() -> Column:
    """The WARC header of a row with url, page_id, record_type, refers_to, payload_digest and payload_bytes."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat(F.concat_ws(
        NEW_LINE, F.lit("WARC/1.1"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format("archived_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),  # left out where the url is null
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Refers-To", _record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: text/html"),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ), F.lit(2 * NEW_LINE))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into a new archive.

    Of the pages whose payloads are equal and have at least ``REVISIT_BYTES``
    bytes, the one with the largest page_id is the response and the others
    revisit it; rows that repeat that page_id are responses too. Smaller payloads
    always are responses. A null html is an empty payload.
    """
    content = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", content.alias("payload")).withColumn(
        "address", F.coalesce(F.sha2("payload", 256), F.lit("")))
    (rows.groupBy("address").agg(F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))

    described = rows.select("page_id", "url", "address", F.sha1("payload").alias("payload_digest"),
                            F.octet_length("payload").cast("long").alias("payload_bytes"))
    # Stored, they are dealt out anew for the join, which can then split a payload that very many pages share.
    latest = stored(described.groupBy("address").agg(F.max("page_id").alias("response_id")), "responses")
    revisit = (F.col("payload_bytes") >= REVISIT_BYTES) & (F.col("page_id") < F.col("response_id"))
    typed = described.join(latest, "address").select(
        "*", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("response_id")).alias("refers_to"), F.current_timestamp().alias("archived_at"))
    (typed.select("address", _header().cast("binary").alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/headers"))


def _field(name: str) -> Column:
    """The value of one header field, or null."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def _page(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records: page_id, record_type, refers_to, header, payload, payload_bytes and payload_digest.

    What is known of a record comes from its header bytes. Revisits come with the full
    payload that they refer to. A payload that no longer has the digest it is stored
    under, or a header that is damaged or does not fit its payload, raises an error.
    """
    address = F.coalesce(F.sha2("payload", 256), F.lit(""))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        F.when(address == F.col("address"), F.col("address")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("address")))).alias("address"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("digest"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "address").select(
        _field("WARC-Record-ID").alias("record_id"), _field("WARC-Type").alias("record_type"),
        _page(_field("WARC-Refers-To")).alias("refers_to"), "header", "payload", "payload_bytes", "digest",
        F.regexp_extract(_field("WARC-Payload-Digest"), "^sha1:([0-9a-f]{40})$", 1).alias("payload_digest"),
        _field("Content-Length").try_cast("long").alias("content_length"))
    revisit = F.col("record_type") == "revisit"
    whole = (F.col("header").cast("string").startswith("WARC/1.1\r\n") & F.col("record_id").isNotNull()
             & (revisit | (F.col("record_type") == "response")) & (revisit == F.col("refers_to").isNotNull())
             & (F.col("payload_digest") == F.col("digest"))
             & (F.col("content_length") == F.when(revisit, 0).otherwise(F.col("payload_bytes"))))
    damaged = F.raise_error(F.concat(F.lit("damaged header of "), F.coalesce("record_id", F.lit("a record"))))
    return records.select(_page(F.col("record_id")).alias("page_id"), F.when(F.coalesce(whole, F.lit(False)), F.col("record_type"))
                          .otherwise(damaged).alias("record_type"), "refers_to", "header", "payload", "payload_bytes", "payload_digest")


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records as plain WARC files, one per task; revisits keep their empty body."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    # A WARC record ends with two line ends, which here separate the rows of a text file.
    records.select(F.concat(F.col("header").cast("string"), body).alias("value")).write.option("lineSep", 2 * NEW_LINE).text(folder)
