"""Web archives (WARC): writing pages as records, and a reader that salvages damaged archives.

Each record is a gzip member of its own, as is usual for archives, and Spark's text writer stores
them, so archives can lie on any file system that Spark writes to and only whole files appear.

The reader checks every member and record. After a failed check it searches for the next member or
version line that passes, goes on from there, and logs the bytes between as a quarantined gap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Equal payloads of at least so many bytes are stored once.
LEAST_SHARED = 100
# Records per archive file at most; a task that reads holds one file.
RECORDS_PER_ARCHIVE = 10_000
PAGE_URI = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
END = b"\r\n\r\n"
FED = 1 << 14

RECORDS = ("archive string, position long, length long, problem string, record_type string, page_id long, url string, "
           "refers_to long, payload_bytes long, payload_digest string, payload binary")


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record: the whole response, or a revisit that names the page with the same payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
    block = http if original is not None else http + payload
    fields = [("WARC-Type", "response" if original is None else "revisit"),
              ("WARC-Record-ID", None if page_id is None else f"<{PAGE_URI}{page_id}>"),
              ("WARC-Target-URI", url and "".join(url.split())),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Payload-Length", len(payload)),
              ("WARC-Refers-To", None if original is None else f"<{PAGE_URI}{original}>"),
              ("WARC-Profile", None if original is None else PROFILE),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + END


def pack(record: bytes) -> bytes:
    """The record as a gzip member that ends in a zero byte.

    A member ends with its length in four bytes, the highest last. That is zero below 16 MiB; a
    longer record is followed by an empty member.
    """
    def member(data: bytes) -> bytes:
        press = zlib.compressobj(1, wbits=31)
        return press.compress(data) + press.flush()

    packed = member(record)
    return packed if packed.endswith(b"\0") else packed + member(b"")


def write_archives(pages: DataFrame, path: str, records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write one record per row of `pages` (page_id, url, html) to archives in the new folder `path`.

    Null html is an empty payload. Of the pages with an equal payload of LEAST_SHARED bytes or more,
    the one with the smallest page_id is stored whole, and the others refer to it. Rows that share
    that smallest id are all stored whole, as are rows whose group has no id at all.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))

    @F.pandas_udf("binary")
    def records(ids: pd.Series, urls: pd.Series, htmls: pd.Series, digests: pd.Series, originals: pd.Series) -> pd.Series:
        # The writer puts a zero byte after each value: the last byte of the member.
        return pd.Series([pack(build_record(None if pd.isna(i) else int(i), u, h.encode("utf-8", "surrogatepass"), d,
                                            None if pd.isna(o) else int(o)))[:-1]
                          for i, u, h, d, o in zip(ids, urls, htmls, digests, originals, strict=True)], dtype=object)

    original = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    (rows.join(shared, "digest", "left")
     .select(records("page_id", "url", "html", "digest", original).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_archive).text(path))


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at a position, and where the next begins. Raises ValueError if a check fails."""
    if data[at:at + len(VERSION)] != VERSION:
        raise ValueError("no version line")
    body = data.find(END, at)
    if body < 0:
        raise ValueError("unfinished header")
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not (size := head.get("content-length", "")).isdecimal():
        raise ValueError("no content length")
    start, stop = body + len(END), body + len(END) + int(size)
    if data[stop:stop + len(END)] != END:
        raise ValueError("wrong content length")
    block, kind = data[start:stop], head.get("warc-type", "")
    payload = block.partition(END)[2] if head.get("content-type", "").startswith("application/http") else block
    digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
    if kind != "revisit" and digest and sha256(payload).hexdigest() != digest:
        raise ValueError("wrong payload digest")
    length = int(head.get("warc-payload-length", len(payload))) if kind == "revisit" else len(payload)
    return {"record_type": kind, "page_id": _page(head.get("warc-record-id")), "url": head.get("warc-target-uri"),
            "refers_to": _page(head.get("warc-refers-to")), "payload_bytes": length,
            "payload_digest": digest or sha256(payload).hexdigest(),
            "payload": None if kind == "revisit" else payload}, stop + len(END)


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE_URI)
    return int(number) if number.lstrip("-").isdecimal() else None


def unpack(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a position, and where it ends. Raises ValueError if damaged."""
    inflate, parts = zlib.decompressobj(wbits=31), []
    try:
        while not inflate.eof:
            if at >= len(data):
                raise ValueError("unfinished member")
            parts.append(inflate.decompress(data[at:at + FED]))
            at += FED
    except zlib.error as error:
        raise ValueError("damaged member") from error
    return b"".join(parts), min(at, len(data)) - len(inflate.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All records of an archive that pass their checks, and the gaps between, in order.

    Records have position and length in the archive and no problem; a gap has the first check that
    failed as its problem. A gap within a member lies where the member does.
    """
    view, at, gap = memoryview(data), 0, None
    while at < len(data):
        try:
            if data[at:at + len(GZIP)] == GZIP:
                content, after = unpack(view, at)
                found = list(salvage(content)) if content else []
            else:
                record, after = parse_record(data, at)
                found = [record | {"problem": None}]
        except ValueError as problem:
            gap = gap or (at, str(problem))
            at = min((x for x in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if x >= 0), default=len(data))
            continue
        if gap:
            yield {"position": gap[0], "length": at - gap[0], "problem": gap[1]}
            gap = None
        for x in found:
            yield x | {"position": at, "length": after - at}
        at = after
    if gap:
        yield {"position": gap[0], "length": len(data) - gap[0], "problem": gap[1]}


def read_archives(spark, path: str, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder; gaps have a `problem` and no page.

    `payloads=False` checks the payloads but leaves them out of the result.
    """
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(frames):
        for frame in frames:
            for archive, data in zip(frame["path"], frame["content"], strict=True):
                rows = []
                for x in salvage(data):
                    rows.append(x | {"archive": archive} | ({} if payloads else {"payload": None}))
                    if len(rows) == 1000:
                        yield _frame(rows, columns)
                        rows = []
                if rows:
                    yield _frame(rows, columns)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, RECORDS)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype="Int64" if c in WHOLE else object) for c in columns})


WHOLE = {"position", "length", "page_id", "refers_to", "payload_bytes"}
