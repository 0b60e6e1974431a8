"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256.  The exact header block of every WARC
record is stored apart from them, with the address of its payload.  Original records come
back by joining the two, and every payload is checked against its address when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import scratch_dir
from starload.sources.files import materialize, read_table

_CONV_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written: four digits for every five of hexadecimal."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def _header(date: str) -> Column:
    """The WARC and HTTP headers of a record, each line ended as the format asks."""
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=UTF-8{_END}Content-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(_END * 2),
    )
    revisit = F.col("record_type") == "revisit"
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    uri = F.replace(F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(" "), F.lit("%20"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), http)


def write_archive(pages: DataFrame, path: str, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``: one record per row, each payload once.

    The payload is the html in UTF-8; a null html is an empty payload, and a null url leaves its
    header line out.  Of records with equal payloads of at least ``smallest_revisit`` bytes, the
    one with the largest page_id is the response and the others revisit it; rows that repeat
    both page_id and payload are all responses.  Rows without a page_id revisit like others.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    content = pages.select("page_id", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    facts = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", F.sha2("payload", 256).alias("address"), base32_sha1(F.col("payload")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    facts = materialize(facts, "page-facts")
    shared = facts.groupBy("address").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeats = (F.col("payload_bytes") >= smallest_revisit) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = facts.join(shared, "address", "left").withColumn("revisits", F.coalesce(repeats, F.lit(False)))
    records.withColumns({
        "record_type": F.when(F.col("revisits"), "revisit").otherwise("response"),
        "refers_to": F.when(F.col("revisits"), F.col("first_id")),
    }).select("address", _header(date).alias("header")).write.parquet(f"{path}/records")
    # Rows known to hold a later copy's payload need not be moved to store each payload once.
    surplus = materialize(
        facts.join(shared, "address").where("page_id is not null and page_id != first_id")
        .select(F.col("page_id").alias("other_id"), F.col("address").alias("other_address")).distinct(), "other-copies",
    )
    one_each = content.join(
        surplus, (F.col("page_id") == F.col("other_id")) & (F.col("address") == F.col("other_address")), "left_anti"
    ).dropDuplicates(["address"])
    one_each.select("address", "payload").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: page_id, record_type, refers_to, payload_bytes, payload_digest, payload, record.

    ``record`` is the original WARC record, byte for byte; a revisit's holds no payload, but
    its other columns describe the full one.  A payload that does not match its address
    raises an error.  Columns that are not selected are not joined or computed.
    """
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    stored = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("address")
    checked = F.when(sound, F.octet_length("payload").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("long")
    )
    payloads = stored.select("address", "payload", checked.alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/records").select(
        "address", "header",
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").try_cast("long").alias("page_id"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*)>").try_cast("long").alias("refers_to"),
    )
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(payloads, "address").select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit((_END * 2).encode())).alias("record"),
    )


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and read every record back; ``record_sha256`` is that of the rebuilt record."""
    path = scratch_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", F.sha2("record", 256).alias("record_sha256")
    )
