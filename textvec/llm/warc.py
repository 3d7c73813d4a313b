"""WARC archives: write crawled pages as records, read records back, assemble captures.

Every page gives a request, a response and a metadata record; the other two name
the response in ``WARC-Concurrent-To``. A payload that an earlier page already
has is written as a revisit record without it. Reading joins the records through
these identifiers and gives one nested row per capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textvec.llm.url_filter import url_host, url_path
from textvec.session import materialize

#: What every record begins with; "1" or "0" follows, the minor version.
MARK = "WARC/1."
VERSION = MARK + "1\r\n"
END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(*parts: Column) -> Column:
    """A UUID name made from the given columns, the same on every run."""
    digest = F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]), 256)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(digest, 1, 32), r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def record(kind: str | Column, headers: dict[str, Column], body: Column) -> Column:
    """One record without its end mark; headers that are null are left out."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]+", " "), F.lit("\r\n")) for name, value in headers.items()
    ]
    return F.concat(
        F.lit(VERSION + "WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit("\r\n"),
        *[F.coalesce(line, F.lit("")) for line in lines],
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(END), body,
    )


def write_archives(
    pages: DataFrame, path: str, shared_from: int = 100, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write all pages as gzip-compressed archives under ``path``.

    Of equal payloads of ``shared_from`` bytes at least, the page with the smallest
    id holds the response and the others revisit it (rows without an id come last).
    A null payload is empty; a null URL leaves the target out.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"),
    ).withColumn("name", record_id(F.col("id"), F.col("url"), F.col("digest")))
    small = materialize(rows.filter(F.col("bytes") >= shared_from).select("id", "name", "digest"), "payload_digests")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "name")
    firsts = small.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("other")).filter("first <> other")
    revisits = (
        small.join(firsts, "digest").filter(F.col("name") != F.col("first.name"))
        .select("name", F.col("first.name").alias("refers_to"), F.col("first.id").alias("refers_id")).distinct()
    )
    # Written first, so that Spark knows its size: beside few revisits the pages are not shuffled.
    rows = rows.join(materialize(revisits, "revisits"), "name", "left")
    seen = F.col("refers_to").isNotNull()
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit(END))
    path_ = F.when(url_path(F.col("url")) == "", F.lit("/")).otherwise(url_path(F.col("url")))
    request = record(
        "request", {"WARC-Record-ID": record_id(F.col("name"), F.lit("request")), "WARC-Concurrent-To": F.col("name"), **common,
                    "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), path_, F.lit(" HTTP/1.1\r\nHost: "), url_host(F.col("url")), F.lit(END)),
    )
    response = record(
        F.when(seen, "revisit").otherwise("response"),
        {"WARC-Record-ID": F.col("name"), **common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
         "WARC-Profile": F.when(seen, SAME_PAYLOAD), "WARC-Refers-To": F.col("refers_to"),
         "Content-Type": F.lit("application/http;msgtype=response")},
        F.concat(http, F.when(seen, "").otherwise(F.col("html"))),
    )
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
    metadata = record(
        "metadata", {"WARC-Record-ID": record_id(F.col("name"), F.lit("metadata")), "WARC-Concurrent-To": F.col("name"), **common,
                     "Content-Type": F.lit("application/warc-fields")},
        F.concat(field("page-id", F.col("id")), field("payload-bytes", F.col("bytes")), field("refers-to-page", F.col("refers_id"))),
    )
    records = rows.select(F.concat_ws(END, request, response, metadata)).write.option("lineSep", END)
    # The fastest level takes a third of the time; archives are about a tenth larger.
    records.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: its headers, ``head`` (the HTTP
    head, or the whole block of other records) and ``payload`` (what follows an HTTP head).

    Files of version 1.0 and 1.1 are read as a stream, cut where a version line may begin;
    a record whose block holds the like is put together again by its length. A record cut
    short, and data between records, end the job.
    """
    mark = MARK.encode()

    def parse(batches):
        import pyarrow as pa

        def record_of(data: bytes, head: int):
            lines = (line.partition(":") for line in data[:head].decode("utf-8", "replace").split("\r\n"))
            headers = {name.strip().lower(): value.strip() for name, _, value in lines}
            return headers, head + 4 + int(headers["content-length"])

        def table(found):
            get = lambda name: pa.array([h.get(name) for h, _ in found], pa.string())
            names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest"]
            heads, payloads = zip(*(
                block.partition(b"\r\n\r\n")[::2] if h.get("content-type", "").startswith("application/http") else (block, b"") for h, block in found
            ))
            text = pa.array([head.decode("utf-8", "replace") for head in heads])
            return pa.RecordBatch.from_arrays([*map(get, names), text, pa.array(payloads, pa.binary())], names=columns)

        data, headers, end = b"", None, 0
        for batch in batches:
            found, size = [], 0
            for value in batch.column(0):
                data = data + mark + value.as_py() if headers is not None else value.as_py()
                if headers is None:
                    head = data.find(b"\r\n\r\n")
                    if head < 0:
                        if data.strip():
                            raise ValueError("a WARC record has no end of headers")
                        continue
                    headers, end = record_of(data, head)
                    start = head + 4
                if len(data) >= end:
                    if data[end:].strip(b"\r\n"):
                        raise ValueError("a WARC record is followed by data that is none")
                    found.append((headers, data[start:end]))
                    size += end
                    headers = None
                    if size > 8_000_000:
                        yield table(found)
                        found, size = [], 0
            if found:
                yield table(found)
        if headers is not None:
            raise ValueError("a WARC record is cut short")

    columns = ["type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "payload_digest", "head", "payload"]
    lines = spark.read.option("lineSep", MARK).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns))


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``type`` (response or revisit),
    ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to``, with its
    ``request`` and its ``metadata`` fields.

    Requests and metadata that name no record here make a row of their own without
    a response. Of several requests or metadata records of one capture, the one
    with the smallest identifier counts. The values of a metadata field that occurs several
    times are given as lines. Repeated records give repeated captures.
    """
    lines = F.filter(F.split(F.col("metadata.fields"), "\r\n"), lambda line: line.contains(":"))
    name = lambda line: F.trim(F.substring_index(line, ":", 1))
    value = lambda line: F.regexp_replace(line, r"^[^:]*:\s*", "")
    names = F.array_distinct(F.transform(lines, name))
    values = F.transform(names, lambda n: F.array_join(F.transform(F.filter(lines, lambda line: name(line) == n), value), "\n"))
    known = records.filter(F.col("type").isin("response", "revisit", "request", "metadata"))
    main = F.col("type").isin("response", "revisit")
    # All records of a capture side by side, so that the archives are read once.
    rows = known.select(
        F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("record_id"), main.alias("main"),
        F.col("record_id").alias("own_id"), *[F.when(main, F.col(c)).alias(c) for c in ("type", "target_uri", "date", "refers_to")],
        F.when(main, F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"), F.when(main, F.col("payload")).alias("payload"),
        F.when(main, F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(F.col("type") == "request", F.struct("record_id", "target_uri", F.col("head").alias("http"))).alias("request"),
        F.when(F.col("type") == "metadata", F.struct("record_id", F.col("head").alias("fields"))).alias("metadata"),
    )
    capture = Window.partitionBy("record_id", F.col("main") & F.col("record_id").isNull())  # without an identifier nothing belongs together
    rows = rows.withColumns({
        "nth": F.row_number().over(capture.orderBy(F.desc("main"), "own_id")), "request": F.min("request").over(capture),
        "metadata": F.min("metadata").over(capture),
    })
    rows = rows.filter(F.col("main") | (F.col("nth") == 1)).drop("main", "own_id", "nth")
    return rows.withColumn("metadata", F.map_from_arrays(names, values))
