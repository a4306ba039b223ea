"""Web archives (WARC): writing pages as records, and reading files in parallel.

A file can be cut anywhere, so tasks look for the record magic. The magic may
also stand inside a payload. So every place that has it is only a candidate,
with the place where its successor would begin. Records are those candidates
that a chain from the start of the file reaches. Within a part of a file,
candidates that follow each other form runs; pointer jumping over the few runs
finds the chain without walking through it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwise.llm.scratch import written

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
LEAST_SHARED_BYTES = 100
BROADCAST_ROWS = 200_000


def payload_copies(pages: DataFrame) -> DataFrame:
    """(id, digest, refers_to) for each page whose payload another page with a smaller id has; short payloads aside."""
    sized = pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).select("id", "digest")
    first = sized.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return sized.join(first, "digest").where("id <> refers_to").select("id", "digest", "refers_to").distinct()


def header(fields: dict[str, Column]) -> Column:
    """A record header with the fields that are not null."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit(MAGIC), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page into WARC files in the new folder ``path``.

    Null html is an empty payload. Of equal payloads of at least 100 bytes the
    page with the smallest id holds the payload, and the others are revisits
    of it. Line breaks in a url become spaces, a null url leaves its field out.

    Every row gets its record, also where ids repeat: rows with one id and
    different payloads are different pages, and of repeated rows each holds the
    payload. A page without an id always holds its payload.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = written(payload_copies(rows), "page-copies")
    # A small table of copies spares shuffling every payload.
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "payload"))
    name = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    record = F.concat(header({
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": name(F.coalesce(F.col("id").cast("string"), F.lit(""))),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Payload-Length": F.octet_length("payload"),
        "WARC-Refers-To": name(F.col("refers_to")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
    }), "block")
    # The line separator is the gap that ends a record.
    rows.join(copies, ["id", "digest"], "left").withColumn("block", block).select(record.alias("value")).write.option("lineSep", GAP).text(path)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between magics: (file, part, row, value), ``row`` growing within a part of a file."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), "value")


def field(name: str) -> Column:
    """A header field's value, null where it is missing."""
    found = F.regexp_extract("header", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every magic with its place in the file, the place that its record's length leads to, and its fields."""
    gap = len(GAP)
    parsed = (
        pieces(spark, path)
        .withColumn("header", F.substring_index("value", GAP, 1))
        .withColumn("size", F.octet_length("value").cast("long"))
        .withColumn("body", F.octet_length("header") + gap)
        .withColumn("length", F.when(F.col("body") <= F.col("size"), field("Content-Length").try_cast("long")))
        .withColumn("length", F.when(F.col("length") >= 0, F.col("length")))
        .withColumn("block", F.expr("cast(substring(cast(value as binary), body + 1, cast(least(length, size) as int)) as string)"))
        .withColumn("payload", payload_of(F.col("block")))
        .select(
            "file", "part", "row", "size", "body", "length",
            field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Refers-To").alias("refers_to"),
            field("WARC-Target-URI").alias("url"), field("WARC-Payload-Digest").alias("stated_digest"), field("WARC-Payload-Length").try_cast("long").alias("stated_bytes"),
            F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    )
    within = Window.partitionBy("file", "part").orderBy("row")
    placed = written(parsed.withColumn("begin", F.sum(F.col("size") + len(MAGIC)).over(within) - F.col("size") - len(MAGIC)), "warc-pieces")
    parts = placed.groupBy("file", "part").agg(F.sum(F.col("size") + len(MAGIC)).alias("total"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return (
        placed.join(parts, ["file", "part"])
        .withColumn("place", F.col("offset") + F.col("begin") - len(MAGIC))
        .withColumn("next", F.col("place") + len(MAGIC) + F.col("body") + F.col("length") + gap)
        .drop("begin", "offset")
    )


def payload_of(block: Column) -> Column:
    """What follows the HTTP header of a record's block, or all of it where there is none."""
    return F.when(block.startswith("HTTP/"), F.expr(f"substr(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + {len(GAP) + 1})")).otherwise(block)


def chained(found: DataFrame) -> DataFrame:
    """The candidates that the chain from place 0 of their file reaches."""
    within = Window.partitionBy("file", "part").orderBy("place")
    starts = F.coalesce((F.lag("next").over(within) != F.col("place")).cast("int"), F.lit(1))
    runs = written(found.withColumn("starts", starts).withColumn("run", F.sum("starts").over(within)).drop("starts"), "warc-runs")
    ends = runs.groupBy("file", "part", "run").agg(F.max_by("next", "place").alias("next"))
    target = runs.select("file", F.col("place").alias("next"), F.col("part").alias("to_part"), F.col("run").alias("to_run"))
    # Each run points to the run that its end leads into, and to the place of entry.
    jump = written(ends.join(target, ["file", "next"]).select("file", "part", "run", "to_part", "to_run", F.col("next").alias("entry")), "warc-jumps")
    reached = runs.where("place = 0").select("file", "part", "run", F.col("place").alias("entry"))
    keys = ["file", "part", "run"]
    while not jump.isEmpty():
        ahead = reached.join(jump.withColumnRenamed("entry", "to_entry"), keys).select("file", F.col("to_part").alias("part"), F.col("to_run").alias("run"), F.col("to_entry").alias("entry"))
        reached = written(reached.union(ahead).distinct(), "warc-reached")
        # The jumps double in length, so their number of rounds is the logarithm of the chain's.
        further = jump.select(*(F.col(c).alias(f"to_{c}") for c in ("part", "run")), "file", F.col("to_part").alias("last_part"), F.col("to_run").alias("last_run"), F.col("entry").alias("last_entry"))
        jump = written(
            jump.drop("entry").join(further, ["file", "to_part", "to_run"])
            .select("file", "part", "run", F.col("last_part").alias("to_part"), F.col("last_run").alias("to_run"), F.col("last_entry").alias("entry")),
            "warc-jumps")
    return runs.join(reached, keys).where("place >= entry").drop("entry", "run")


def whole_payloads(spark: SparkSession, path: str, found: DataFrame, cut: DataFrame) -> DataFrame:
    """(file, place, payload) for the records ``cut``, whose payload holds a magic and so came in pieces."""
    number = F.row_number().over(Window.partitionBy("file", "part").orderBy("row"))
    owner = F.last("owner", ignorenulls=True).over(Window.partitionBy("file").orderBy("place"))
    marked = found.select("file", "part", "row", "place").join(cut.select("file", "place", F.col("place").alias("owner"), "next", "body", "length"), ["file", "place"], "left")
    marked = marked.withColumn("number", number)
    spans = cut.select("file", F.col("place").alias("owner"), "next", "body", "length")
    marked = marked.withColumn("owner", owner).select("file", "part", "number", "place", "owner").join(spans, ["file", "owner"]).where("place < next")
    texts = pieces(spark, path).withColumn("number", number).select("file", "part", "number", "value")
    joined = texts.join(marked, ["file", "part", "number"]).groupBy("file", "owner", "body", "length").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("held"))
    return (
        joined.withColumn("value", F.concat_ws(MAGIC, F.transform("held", lambda h: h["value"])))
        .withColumn("block", F.expr("cast(substring(cast(value as binary), body + 1, cast(length as int)) as string)"))
        .select("file", F.col("owner").alias("place"), payload_of(F.col("block")).alias("payload"))
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all uncompressed WARC files in ``path``, with the length and SHA-256 of their payloads.

    Returns file, place, type, record_id, refers_to, url, stated_digest,
    stated_bytes, payload_bytes and payload_digest. A magic inside a payload
    starts no record. A file that does not begin with the magic has none, and
    a broken record ends its file.
    """
    found = written(candidates(spark, path), "warc-candidates")
    records = chained(found).where("length is not null")
    cut = written(records.where("size < body + length").select("file", "place", "next", "body", "length"), "warc-cut")
    columns = ["file", "place", "type", "record_id", "refers_to", "url", "stated_digest", "stated_bytes", "payload_bytes", "payload_digest"]
    if cut.isEmpty():
        return records.select(*columns)
    whole = whole_payloads(spark, path, found, cut).select(
        "file", "place", F.octet_length("payload").cast("long").alias("whole_bytes"), F.sha2("payload", 256).alias("whole_digest"))
    return (
        records.join(whole, ["file", "place"], "left")
        .withColumns({"payload_bytes": F.coalesce("whole_bytes", "payload_bytes"), "payload_digest": F.coalesce("whole_digest", "payload_digest")})
        .select(*columns)
    )


def page_records(records: DataFrame) -> DataFrame:
    """Records of pages as (page_id, payload_bytes, payload_digest, record_type, refers_to); revisits state their payload."""
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d*)>", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return records.select(
        number("record_id").alias("page_id"), F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("stated_digest", ":", -1)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
