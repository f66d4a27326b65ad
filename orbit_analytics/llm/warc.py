"""WARC archives of web pages, and a reader that recovers what damage leaves.

Archives hold one gzip member per record.  Pages with equal payloads are stored
once; the others are ``revisit`` records that carry the payload's digest and
length but not the payload.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbit_analytics.llm.batches import text_slices, tidy
from orbit_analytics.llm.folders import open_folder

DATE = "2000-01-01T00:00:00Z"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Where a gzip member or an uncompressed record may begin.
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.")
RECORDS = ("archive string, offset long, size long, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary, gap string")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed record: a response, or a revisit if ``refers_to`` is given."""
    block = HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; return the archives' names.

    The payload is the HTML in UTF-8; null counts as empty.  Of pages with equal
    payloads of ``least_bytes`` or more, the smallest ``page_id`` is stored as
    response and the others revisit it; repeated rows of that id are responses
    too, and pages with equal payloads but no id at all are all responses.
    Other columns are ignored; an empty table gives no archives.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (hashed.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = hashed.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        name, file = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in text_slices(batches, 2):
            file = file or (fs.open_output_stream(f"{path}/{name}", compression=None) if batch.num_rows else None)
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                record = record_bytes(page_id, url, html.encode(), digest, refers_to)
                file.write(packer.compress(record) + packer.flush())
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return rows.mapInArrow(tidy(write), "archive string").checkpoint()


def parse_records(data: bytes) -> list[dict]:
    """The records of ``data``, one after the other; ValueError if any byte is not as it should be."""
    records, at = [], 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/1."):
            raise ValueError("no version line")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        block_end = end + 4 + int(fields.get("content-length", "none"))
        if data[block_end:block_end + 4] != b"\r\n\r\n":
            raise ValueError("the block does not end where it should")
        head, _, payload = data[end + 4:block_end].partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        revisit = fields.get("warc-type") == "revisit"
        if not revisit and digest and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("the payload does not match its digest")
        page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
        records.append({
            "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
            "refers_to": page("warc-refers-to"), "payload_bytes": int(length[1]) if length else len(payload),
            "payload_digest": digest or hashlib.sha256(payload).hexdigest(), "payload": None if revisit else payload})
        at = block_end + 4
    return records


def read_unit(data: memoryview, at: int) -> tuple[list[dict], int]:
    """The records that begin at ``at`` (one gzip member, or one plain record) and where they end."""
    if bytes(data[at:at + 2]) == b"\x1f\x8b":
        member, parts, end = zlib.decompressobj(31), [], at
        while not member.eof:
            if end >= len(data):
                raise ValueError("the member is cut off")
            parts.append(member.decompress(data[end:end + (1 << 16)]))
            end = min(end + (1 << 16), len(data))
        return parse_records(b"".join(parts)), end - len(member.unused_data)
    head = re.compile(rb"WARC/1\..*?\r\n\r\n", re.S).match(data, at)
    length = head and re.search(rb"(?im)^content-length:\s*(\d+)", head[0])
    if not length:
        raise ValueError("no record begins here")
    end = head.end() + int(length[1]) + 4
    return parse_records(bytes(data[at:end])), end


def salvage(data: memoryview) -> Iterator[tuple[int, int, list[dict], str | None]]:
    """Yield ``(offset, size, records, problem)`` for every stretch of an archive.

    Where a check fails, the bytes up to the next member or version line that
    passes all checks are a gap: no records, and the problem first met.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            records, end = read_unit(data, at)
        except (ValueError, zlib.error) as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            following = STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, [], problem
        yield at, end - at, records, None
        at, gap = end, None
    if gap is not None:
        yield gap, len(data) - gap, [], problem


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the named archives: a row per record, and one per quarantined stretch of bytes.

    Records have a null ``gap``; for a stretch that no record could be read
    from, ``gap`` says what was wrong and only ``archive``, ``offset`` and
    ``size`` are set beside it.  A revisit has the digest and length of the
    payload it refers to, and a null ``payload``; without ``payloads`` all are null.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            file, rows, held = fs.open_input_file(f"{path}/{archive}"), [], 0
            for offset, size, records, gap in salvage(memoryview(file.read_buffer())):
                place = dict.fromkeys(names) | {"archive": archive, "offset": offset, "size": size, "gap": gap}
                rows += [place | record | ({} if payloads else {"payload": None}) for record in records or [{}]]
                held += size
                if held > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(tidy(read), RECORDS)
