"""WARC archives of web pages: written by Spark, and read back by verifying the chain of records.

A record is a header, a blank line, the payload and two line ends.  Spark's text writer
makes such files when each row is one record and the row separator is the two line ends.
Only plain ``WARC/1.0`` files are handled; compression would hide the record boundaries.

A reader that starts anywhere must find record starts, but a payload may itself contain the
text ``WARC/1.0``.  So every place that looks like a record start is only a candidate.  Each
candidate names its successor, by its own length.  The first byte of a file starts a record,
and pointer jumping from there (successor, second successor, fourth, ...) reaches exactly
the true records; the rest lay inside payloads.

Defined results: a null html is an empty payload; a null page id is kept as null and counts
as larger than any other; rows repeated under one page id with equal payloads are all
responses if one is; an empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.storage import HashFilter, saved
from tracklens.session import work_path
from tracklens.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base32: five hexadecimal digits make four characters."""
    digest = F.sha1(payload.cast("binary"))
    out = []
    for k in range(0, 40, 5):
        bits = F.conv(F.substring(digest, k + 1, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*out)


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into folders below ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with the smallest
    page id is the response; the others are revisits that name it and carry no payload.
    Only pages that may share their payload are shuffled; the rest are written where they are read.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("bytes"),
                        sha1_base32(html).alias("digest"))
    firsts = saved(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                   "repeated-payloads")
    seen = HashFilter(firsts.select(F.xxhash64("digest")))

    @F.pandas_udf("boolean")
    def shared(key: pd.Series) -> pd.Series:
        return pd.Series(seen.maybe(key.to_numpy(np.int64)))

    marked = rows.withColumn("shared", shared(F.xxhash64("digest")))
    single = marked.where(~F.col("shared")).withColumn("first", F.lit(None).cast("long"))
    _records(single, least_bytes).write.option("lineSep", BLANK).text(f"{path}/single")
    _records(marked.where("shared").join(firsts, "digest", "left"), least_bytes).write.option("lineSep", BLANK).text(f"{path}/shared")


def _records(rows: DataFrame, least_bytes: int) -> DataFrame:
    revisit = (F.col("bytes") >= least_bytes) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    return rows.select(F.concat(
        F.lit(MAGIC), line("WARC-Type", kind), line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("Content-Length", F.octet_length(body)), F.lit("\r\n"), body).alias("value"))


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text of all files cut at every place that looks like a record start, so that tasks can share a large file."""
    return (spark.read.option("lineSep", MAGIC).option("recursiveFileLookup", "true").text(path)
            .select("value", F.octet_length("value").cast("long").alias("size"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place")))


def located(cut: DataFrame) -> DataFrame:
    """``cut`` with ``start``, each piece's byte offset in its file (of its magic text; negative before the first).

    Offsets are sums of lengths: within a split, in reading order, then over the splits of a file.
    """
    step = F.col("size") + len(MAGIC)
    splits = cut.groupBy("file", "split").agg(F.sum(step).alias("all"))
    earlier = (Window.unboundedPreceding, -1)
    bases = splits.select("file", "split", F.coalesce(F.sum("all").over(
        Window.partitionBy("file").orderBy("split").rowsBetween(*earlier)), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum(step).over(Window.partitionBy("file", "split").orderBy("place").rowsBetween(*earlier)), F.lit(0))
    return (cut.withColumn("inside", inside).join(bases, ["file", "split"])
            .withColumn("start", F.col("base") + F.col("inside") - len(MAGIC)).drop("base", "inside", "split", "place"))


def _field(name: str) -> Column:
    return F.expr(f"nullif(regexp_extract(head, '(?m)^{name}: ([^\\r\\n]*)', 1), '')")


def _parsed(df: DataFrame) -> DataFrame:
    """Header fields of each piece, and ``next``: how far its own length puts the next record."""
    end = F.instr("value", BLANK)
    df = df.withColumn("head", F.when(end > 0, F.substring(F.col("value"), F.lit(1), end + 1)).otherwise(F.lit("")))
    df = df.withColumn("length", F.expr("try_cast(regexp_extract(head, '(?m)^Content-Length: ([0-9]+)', 1) AS BIGINT)"))
    return df.withColumn("step", F.octet_length("head") + 2 + F.col("length") + len(BLANK) + len(MAGIC))


def reachable(links: DataFrame) -> DataFrame:
    """The rows (file, start) of ``links`` (file, start, next) that the chain from offset 0 of their file reaches.

    After round k the first 2**k records are known and every link spans 2**k records.
    """
    links = saved(links.withColumn("real", F.col("start") == 0), "record-links")
    longest = links.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range(int(longest).bit_length()):
        ahead = links.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        found = links.where("real").select("file", F.col("next").alias("start"), F.lit(True).alias("hit"))
        links = saved(links.join(ahead, ["file", "next"], "left").join(found, ["file", "start"], "left")
                      .select("file", "start", F.col("after").alias("next"), (F.col("real") | F.col("hit").isNotNull()).alias("real")), "record-links")
    return links.where("real").select("file", "start")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The true records below ``path``: page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Bytes and digest are computed from the payload where the record carries one.
    """
    def facts(df: DataFrame, body: Column) -> list[Column]:
        revisit = F.col("record_type") == "revisit"
        return [F.expr("try_cast(regexp_extract(id, '<urn:page:(-?[0-9]+)>', 1) AS BIGINT)").alias("page_id"), "url", "record_type",
                F.expr("try_cast(regexp_extract(refers, '<urn:page:(-?[0-9]+)>', 1) AS BIGINT)").alias("refers_to"),
                F.when(revisit, F.col("told_bytes").cast("long")).otherwise(F.octet_length(body).cast("long")).alias("payload_bytes"),
                F.when(revisit, F.regexp_replace("told_digest", "^sha1:", "")).otherwise(sha1_base32(body)).alias("payload_digest")]

    fields = [_field("WARC-Type").alias("record_type"), _field("WARC-Record-ID").alias("id"), _field("WARC-Target-URI").alias("url"),
              _field("WARC-Refers-To").alias("refers"), _field("WARC-Payload-Length").alias("told_bytes"), _field("WARC-Payload-Digest").alias("told_digest")]
    parsed = _parsed(pieces(spark, path))
    whole = F.col("step") == F.col("size") + len(MAGIC)      # nothing in the payload looks like a record start
    body = F.expr(f"substring(value, length(head) + 3, length(value) - length(head) - 2 - {len(BLANK)})")
    place = ["file", "split", "place", "size", "step"]
    scanned = parsed.select(*place, whole.alias("whole"), "value", "head", *fields)
    scanned = scanned.select(*place, "whole", *facts(scanned, body))
    found = saved(located(scanned).where("start >= 0"), "record-candidates")
    links = found.where("step IS NOT NULL").select("file", "start", (F.col("start") + F.col("step")).alias("next"))
    real = found.join(saved(reachable(links), "records"), ["file", "start"])
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]

    # the few records whose payload was cut are put together again from all pieces of their files
    broken = saved(real.where("NOT whole").select(F.col("file").alias("owner"), F.col("start").alias("record"), F.col("step").alias("span")), "cut-records")
    cut = located(pieces(spark, path).join(broken.select(F.col("owner").alias("file")).distinct(), "file", "left_semi")).where("start >= 0")
    parts = cut.join(broken, F.expr("file = owner AND start >= record AND start < record + span"))
    joined = (parts.groupBy("owner", "record").agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
              .select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    mended = _parsed(joined).select("value", "head", *fields)
    return real.where("whole").select(*columns).unionByName(mended.select(*facts(mended, body)))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC files and read every record back, with its payload's size, digest and type."""
    path = work_path(spark, "warc")
    write_archive(read_table(spark, base, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
