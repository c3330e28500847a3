"""Write web pages as WARC archives and read archives back.

Records are text lines of the text format with the end mark of a record as the
line separator, so Spark writes and reads the archives on any file system it
knows, in splits of any size.

Reading splits a file wherever the first line of a record stands. Such a line can
also stand inside a payload, so each place is only a candidate: its header names
the length and with it the place of its successor. Records are the candidates that
a chain of successors reaches from the start of the file. Where every candidate's
successor is simply the next one, that holds for all of them; in the other files
the chains are followed by pointer jumping, which doubles the distance each round,
and payloads that were cut at such a line are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.texts import read
from syncwright.operators.lookups import checked_broadcast
from syncwright.session import cut_lineage, new_folder

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Digits of Spark's base 32 and those of RFC 4648.
DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    sha = F.sha1(payload.cast("binary"))
    fives = [F.lpad(F.conv(F.substring(sha, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*fives)), *DIGITS)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder.

    The payload is the html in UTF-8, empty for NULL. Of pages with equal payloads
    of at least ``min_revisit_bytes`` the one with the largest page_id is written
    in full and the others refer to it; rows that repeat that page_id are all
    written in full, as are those of a group without any page_id.
    """
    p = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    p = p.withColumn("digest", payload_digest(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    copies = (
        p.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1 AND _kept IS NOT NULL")
    )
    # Few payloads have copies. A written table lets Spark split the join where one has very many.
    p = p.join(cut_lineage(copies), F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("_kept").isNotNull() & ~F.col("_kept").eqNullSafe(F.col("page_id"))

    def uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        uri("page_id"),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]+", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), uri("_kept"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END),
        block,
    )
    p.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)


def _candidates(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """Every place where a record may start: file, at, next_at (of the following
    candidate, or the end of the file), end (of the record by its header; NULL
    without a length), the header and the piece of the file up to ``next_at``."""
    pieces = (
        spark.read.option("lineSep", MAGIC).text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("nth", F.monotonically_increasing_id())
    )
    if files is not None:
        pieces = pieces.join(checked_broadcast(files), "file", "left_semi")
    pieces = pieces.withColumn("header", F.substring_index("value", END, 1))
    return pieces.select(
        "file",
        "block",
        "nth",
        "value",
        "header",
        F.octet_length("value").alias("length"),
        F.octet_length("header").alias("header_length"),
        F.expr("try_cast(nullif(regexp_extract(header, '(?im)^Content-Length:[ \\t]*([0-9]{1,18})[ \\t]*\\r?$', 1), '') AS long)").alias("content_length"),
    )


def _placed(pieces: DataFrame) -> DataFrame:
    """Add the byte offsets. Takes narrow rows: one window per file goes over them."""
    file = Window.partitionBy("file").orderBy("block", "nth")
    placed = pieces.withColumn("ends", F.sum(F.col("length") + len(MAGIC)).over(file) - len(MAGIC))
    placed = placed.withColumn("at", F.col("ends") - F.col("length") - len(MAGIC))
    # The piece before the first candidate is empty and is dropped.
    return placed.where("at >= 0").withColumn(
        "end", F.col("at") + len(MAGIC) + F.col("header_length") + F.col("content_length") + 2 * len(END)
    )


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, at) of the candidates on the chain from the start of each file."""
    jumps = cut_lineage(candidates.where("end IS NOT NULL").select("file", "at", "end"))
    reached = jumps.where("at = 0").select("file", "at")
    while not jumps.isEmpty():
        reached = cut_lineage(
            reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("end").alias("at"))).distinct()
        )
        onward = jumps.select("file", F.col("at").alias("end"), F.col("end").alias("_end"))
        jumps = cut_lineage(jumps.join(onward, ["file", "end"]).select("file", "at", F.col("_end").alias("end")))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in a folder.

    Returns record_type, page_id, refers_to, url, payload (binary; NULL for a
    revisit), payload_bytes and payload_digest, the last two of the full payload: of
    a response as read, of a revisit as its headers say. What is cut short at the end
    of a file is left out, and so is all that follows a record without a length.
    """
    found = _candidates(spark, path)
    # What follows the piece is known to belong to the record only if lengths agree.
    whole = F.col("header_length") + F.col("content_length") + 2 * len(END) == F.col("length")
    last = F.col("header_length") + F.col("content_length") + len(END) == F.col("length")
    odd = cut_lineage(
        found.where((F.col("length") > 0) & ~F.coalesce(whole | last, F.lit(False))).select("file").distinct()
    )
    records = found.where(F.coalesce(whole, F.lit(False)))
    if not odd.isEmpty():
        records = records.join(checked_broadcast(odd), "file", "left_anti")
        narrow = ["file", "block", "nth", "length", "header_length", "content_length"]
        pieces = _candidates(spark, path, odd)
        places = cut_lineage(_placed(pieces.select(*narrow, "value", "header")))
        on_chain = _reached(places).withColumn("real", F.lit(True))
        places = places.join(on_chain, ["file", "at"], "left")
        so_far = Window.partitionBy("file").orderBy("at")
        owner = F.last(F.when(F.col("real"), F.struct("at", "end", "header", "header_length", "content_length")), True)
        owned = places.withColumn("own", owner.over(so_far)).where("own IS NOT NULL AND at < own.end")
        joined = owned.groupBy("file", "own").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("value")
        )
        joined = joined.select("file", "own.*", "value", F.octet_length("value").alias("length"))
        joined = joined.where(F.col("length") + len(MAGIC) == F.col("end") - F.col("at"))
        records = records.select("header", "value", "header_length", "content_length").unionByName(
            joined.select("header", "value", "header_length", "content_length")
        )
    block = F.substring(F.col("value").cast("binary"), F.col("header_length") + len(END) + 1, F.col("content_length").cast("int"))
    r = records.select(_field("WARC-Type").alias("record_type"), "header", block.alias("block"))
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    r = r.withColumn("http", http).withColumn("is_full", F.col("record_type") != "revisit")
    body = F.substring(F.col("block"), F.octet_length("http") + len(END) + 1, F.octet_length("block"))
    r = r.withColumn("payload", F.when(F.col("is_full"), body))

    def page(name: str) -> Column:
        return F.expr(f"try_cast(regexp_extract(header, '(?im)^{name}: <urn:page:(.*)>', 1) AS long)")

    told = F.expr("try_cast(regexp_extract(http, '(?im)^Content-Length: ([0-9]+)', 1) AS long)")
    return r.select(
        "record_type",
        page("WARC-Record-ID").alias("page_id"),
        page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
        "payload",
        F.when(F.col("is_full"), F.octet_length("payload").cast("long")).otherwise(told).alias("payload_bytes"),
        F.when(F.col("is_full"), payload_digest(F.col("payload")))
        .otherwise(F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "")).alias("payload_digest"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and list the records."""
    path = new_folder(spark, "warc")
    write_archives(read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
