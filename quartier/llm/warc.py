"""Web archives compressed record by record with a dictionary of their own.

Each archive is a ``.warc.zst`` file: a leading skippable frame holds a
Zstandard dictionary trained on the archive's own records, then every record
is a frame of its own compressed with it. Pages share much markup, which a
small record cannot show the compressor by itself. Pages with equal payloads
are stored once; the others become revisit records that name the stored one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.corpus import MAX_BROADCAST_IDS, run_dir, stored
from quartier.llm.files import locate, new_file

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
# Records of an archive that its dictionary is trained on, in bytes.
SAMPLE_BYTES = 1 << 21
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_BYTES = 1 << 17


def dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``samples``; of too few, their bytes themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:].ljust(8))


def record(page: dict, date: str) -> bytes:
    """One WARC record of a page with ``payload``, ``digest`` and ``refers_to``."""
    revisit = page["refers_to"] is not None
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    block = HTTP_HEAD if revisit else HTTP_HEAD + page["payload"]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name(page["page_id"])),
              ("WARC-Date", date), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode()),
              ("Payload-Length", len(page["payload"])),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if revisit:
        fields[1:1] = [("WARC-Profile", REVISIT), ("WARC-Refers-To", name(page["refers_to"]))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least: int = 0, folder: str | None = None,
                   date: str | None = None) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``).

    The payload is the page's UTF-8 text (null: empty). Of records with
    equal payloads of at least ``least`` bytes the one with the largest
    ``page_id`` is a response, and the others revisit it; rows that repeat
    that ``page_id`` are all responses, and so are rows without one. ``date``
    is the records' time of capture in ISO 8601 (default: now). Returns one
    row per archive: ``path`` and ``n_records``; an empty table writes none.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    stored_once = (rows.filter(F.octet_length("payload") >= least).groupBy("digest")
                   .agg(F.count("*").alias("n"), F.max("page_id").alias("first")).filter("n > 1")
                   .select("digest", "first"))
    stored_once = stored(stored_once, "archive-payloads")
    small = stored_once.count() <= MAX_BROADCAST_IDS
    long_enough = F.octet_length("payload") >= least
    rows = (rows.join(F.broadcast(stored_once) if small else stored_once.hint("merge"), "digest", "left")
            .withColumn("refers_to", F.when(long_enough & (F.col("first") != F.col("page_id")), F.col("first")))
            .select("page_id", "url", "payload", "digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(page, date) for batch in batches
                   for start in range(0, len(batch), 200) for page in batch.slice(start, 200).to_pylist())
        samples, size = [], 0
        for r in records:
            samples.append(r)
            size += len(r)
            if size >= SAMPLE_BYTES:
                break
        if not samples:
            return
        learned = dictionary(samples)
        packer = zstandard.ZstdCompressor(level=3, dict_data=learned)
        path, n = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.zst", 0
        with new_file(path) as out:
            content = learned.as_bytes()
            out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
            for part in (samples, records):
                for r in part:
                    out.write(packer.compress(r))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n}])

    return stored(rows.mapInArrow(write, "path string, n_records long"), "archive-list")


def archive_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, in order."""
    system, name = locate(path)
    with system.open_input_stream(name, compression=None) as file:
        head = file.read(8)
        if int.from_bytes(head[:4], "little") != DICTIONARY_FRAME:
            raise ValueError(f"{path} has no dictionary")
        learned = zstandard.ZstdCompressionDict(file.read(int.from_bytes(head[4:], "little")))
        unpacker = zstandard.ZstdDecompressor(dict_data=learned)
        data = file.read(READ_BYTES)
        while data:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise ValueError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else file.read(READ_BYTES)
            fields, _, block = b"".join(parts).partition(b"\r\n\r\n")
            lines = fields.decode().split("\r\n")[1:]
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            data = data or file.read(READ_BYTES)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of archives: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` (of the full payload, for revisits
    as recorded) and ``payload`` (null for revisits)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def page(field: str | None) -> int | None:
        number = (field or "")[len("<urn:page:"):-1]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            out, size = [], 0
            for fields, block in archive_records(path):
                payload = None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2]
                out.append({
                    "page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                    "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                    "payload_bytes": int(fields["Payload-Length"]) if payload is None else len(payload),
                    "payload": payload})
                size += len(block)
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
