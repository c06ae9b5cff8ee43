"""WARC archives written and read with Spark.

Writing: pages with equal payloads are stored once, as a ``response``; the others
become ``revisit`` records that name it. Records are UTF-8 text files, one record
after another.

Reading: the text ``WARC/1.1`` also occurs inside payloads, so its occurrences are
only candidates. Each task notes, for every candidate in its part of a file, where
the record that would start there ends, which is where the next one starts. A
record is real only if this chain reaches it from the file's start. Runs of
candidates that follow each other directly are drawn together first. Pointer
jumping then doubles the distance that each link spans, until every reachable run
is known.

Results: a null payload is empty. Pages with a null id are written and read back
with a null id; they are revisits only if a page with an id has the same payload.
Rows that repeat an id and payload are written once each, alike. Line breaks in
URLs are percent-encoded. An empty table gives an empty archive and result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capindex.llm.texts import stored

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
# Spark's bitmaps have 4096 bytes.
BITMAP_BITS = 4096 * 8
MARK_GROUPS = 1024
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base-32 SHA-1: the digest in groups of 60, 60 and 40 bits."""
    digest = F.sha1(payload)
    groups = [(1, 15, 12), (16, 15, 12), (31, 10, 8)]
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, at, n), 16, 32), out, "0") for at, n, out in groups))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def with_mark(rows: DataFrame, page_id: str, digest: str) -> DataFrame:
    """Add each row's place in a set of bitmaps: the bitmap and the bit within it."""
    place = F.pmod(F.xxhash64(page_id, digest), F.lit(MARK_GROUPS * BITMAP_BITS))
    return rows.withColumns({"mark_group": F.floor(place / BITMAP_BITS), "mark_bit": place % BITMAP_BITS})


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One WARC record per row of ``pages`` (page_id, url, html), as text without
    the blank lines that end it. Payloads of at least ``least_bytes`` that are
    equal are stored once, with the largest page_id."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    # Decided on ids and digests alone, so that payloads are shuffled once, by id.
    known = rows.select("page_id", "digest", "size").distinct()
    kept = (
        known.filter((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"))
    )
    revisits = known.filter(F.col("size") >= least_bytes).join(kept, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = revisits.select(F.col("page_id").alias("revisit_id"), F.col("digest").alias("revisit_digest"), "refers_to")
    # Few pages are revisits. A row whose mark isn't among theirs is none, so only
    # the others' payloads are shuffled for the join.
    rows, marks = with_mark(rows, "page_id", "digest"), with_mark(revisits, "revisit_id", "revisit_digest")
    marks = marks.groupBy("mark_group").agg(F.expr("bitmap_construct_agg(mark_bit)").alias("marks"))
    # At most MARK_GROUPS rows of 4 KB.
    tested = rows.join(F.broadcast(marks), "mark_group", "left")
    byte = F.conv(F.hex(F.substring("marks", (F.col("mark_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, int(mark_bit % 8))")) != 0, F.lit(False))
    tested = tested.withColumn("marked", marked).drop("marks", "mark_group", "mark_bit")
    decided = tested.filter("marked").join(
        revisits, F.col("page_id").eqNullSafe(F.col("revisit_id")) & (F.col("digest") == F.col("revisit_digest")), "left"
    )
    decided = tested.filter("not marked").unionByName(decided, allowMissingColumns=True)
    revisit = F.col("refers_to").isNotNull()
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(BLANK))
    block = F.when(revisit, "").otherwise(F.concat(http, "payload"))
    header = F.concat_ws(
        "\r\n",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), urn(F.col("page_id"))),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        # An extension field: a revisit has no payload whose length could be read.
        F.concat(F.lit("X-Payload-Length: "), "size"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return decided.select(F.concat(F.lit(MAGIC), header, F.lit(BLANK), block).alias("value"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    page_records(pages, least_bytes).write.option("lineSep", BLANK).text(path)


def describe(pieces: DataFrame) -> DataFrame:
    """Read the column ``value``, the text after the magic, as a record: how long
    the record is with its magic and closing blank lines, and its fields."""
    head = F.substring_index("value", BLANK, 1)
    field = lambda name, form: F.regexp_extract(head, rf"(?:^|\r\n){name}: {form}(?=\r\n|$)", 1)
    number = lambda name, form=r"(\d{1,18})": F.nullif(field(name, form), F.lit("")).cast("long")
    binary = F.col("value").cast("binary")
    block = lambda: F.substring(binary, F.octet_length(head) + len(BLANK) + 1, F.col("block_length").cast("int"))
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), BLANK, 1)) + len(BLANK)
    revisit = F.col("record_type") == "revisit"
    payload = F.substring("block", http + 1, F.octet_length("block"))
    return (
        pieces.withColumn("block_length", number("Content-Length"))
        .withColumns(
            {
                "record_length": len(MAGIC) + F.octet_length(head) + 2 * len(BLANK) + F.col("block_length"),
                "record_type": field("WARC-Type", r"(\w+)"),
                "page_id": number("WARC-Record-ID", r"<urn:page:(-?\d*)>"),
                "refers_to": number("WARC-Refers-To", r"<urn:page:(-?\d*)>"),
                "url": F.nullif(field("WARC-Target-URI", r"([^\r\n]*)"), F.lit("")),
                "block": block(),
            }
        )
        .withColumn("payload_bytes", F.when(revisit, number("X-Payload-Length")).otherwise(F.octet_length(payload)).cast("long"))
        .withColumn(
            "payload_digest",
            F.when(revisit, field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).otherwise(base32_sha1(payload)),
        )
        .drop("block", "block_length")
    )


def pieces_of(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of the files between two occurrences of the magic text, by file,
    part of the file and order within it."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("seq"),
            F.octet_length("value").cast("long").alias("length"),
            F.sha1(F.col("value").cast("binary")).alias("content"),
            "value",
        )
    )


def with_offsets(pieces: DataFrame) -> DataFrame:
    """Add each piece's offset, that of the magic text in front of it. The sums of
    whole parts come first, so that no task needs a whole file."""
    width = F.col("length") + len(MAGIC)
    parts = pieces.groupBy("file", "part").agg(F.sum(width).alias("part_length"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file", "part", F.coalesce(F.sum("part_length").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("file", "part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("part_start") + F.coalesce(F.sum(width).over(within), F.lit(0)) - len(MAGIC)
    return pieces.join(starts, ["file", "part"]).withColumn("at", at).drop("part_start")


def reachable(links: DataFrame) -> DataFrame:
    """The candidates (file, at) that the chain of ``links`` (file, part, at,
    next) reaches from each file's start, by pointer jumping."""
    order = Window.partitionBy("file", "part").orderBy("at")
    # A run goes on while each candidate is followed by the one it points to, and
    # starts anew where a jump from elsewhere lands.
    jumps = links.withColumn("following", F.lead("at").over(order)).filter("next is not null and not next <=> following")
    landings = jumps.select("file", F.col("next").alias("at")).distinct().withColumn("landed", F.lit(True))
    marked = links.join(landings, ["file", "at"], "left").withColumn(
        "head", F.col("landed").isNotNull() | ~F.lag("next").over(order).eqNullSafe(F.col("at"))
    )
    runs = stored(marked.withColumn("run", F.max(F.when(F.col("head"), F.col("at"))).over(order)).select("file", "at", "next", "run"), "warc_runs")
    jump = stored(runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("next")).join(
        runs.select("file", F.col("run").alias("next")).distinct(), ["file", "next"], "left_semi"
    ).select("file", "run", "next"), "warc_jumps")
    reached = runs.filter("run = 0").select("file", "run").distinct()
    while not jump.isEmpty():
        landed = reached.join(jump, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = stored(reached.union(landed).distinct(), "warc_reached")
        further = jump.select("file", F.col("run").alias("next"), F.col("next").alias("beyond"))
        jump = stored(jump.join(further, ["file", "next"]).select("file", "run", F.col("beyond").alias("next")), "warc_jumps")
    return runs.join(reached, ["file", "run"], "left_semi").select("file", "at", "next")


def rejoined(pieces: DataFrame, found: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds the magic text, put together again from their
    pieces. ``found`` has all pieces' places, ``cut`` the records' starts.

    The files are read a second time for the texts, found by the digest of their
    content: where a scan splits the files changes with the cluster."""
    starts = found.join(cut.select("file", "at", F.col("at").alias("start"), F.col("next").alias("end")), ["file", "at"], "left")
    start = F.struct("start", "end")
    known = starts.withColumn("own", F.when(F.col("start").isNotNull(), start))
    parts = known.groupBy("file", "part").agg(F.max("own").alias("last"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("file", "part", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("file", "part").orderBy("at")
    owner = F.coalesce(F.max("own").over(within), F.col("carried"))
    members = known.join(carried, ["file", "part"]).withColumn("owner", owner).filter("at < owner.end")
    members = stored(members.select("file", "at", "content", F.col("owner.start").alias("start")), "warc_pieces")
    texts = pieces.select("content", "value").join(members.select("content").distinct(), "content", "left_semi")
    texts = members.join(texts.dropDuplicates(["content"]), "content")
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))
    return describe(texts.groupBy("file", "start").agg(F.array_join(ordered.getField("value"), MAGIC).alias("value")))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The real records of the archives: page_id, payload_bytes, payload_digest
    (computed from the payload for responses), record_type, refers_to and url."""
    pieces = pieces_of(spark, path)
    # A record that no false candidate cuts is measured where it is read, so that
    # only numbers and digests are shuffled.
    found = stored(with_offsets(stored(describe(pieces).drop("value"), "warc_described")), "warc_found")
    links = found.filter("record_length is not null and at >= 0")
    real = reachable(links.select("file", "part", "at", (F.col("at") + F.col("record_length")).alias("next")))
    records = found.join(real, ["file", "at"])
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    is_whole = F.col("record_length") == F.col("length") + len(MAGIC)
    cut = stored(records.filter(~is_whole).select("file", "at", "next"), "warc_cut")
    whole = records.filter(is_whole).select(*fields)
    return whole if cut.isEmpty() else whole.unionByName(rejoined(pieces, found, cut).select(*fields))
