"""Web archives (WARC 1.1) in Zstandard files with a dictionary.

An archive starts with a skippable frame that holds the dictionary. Every record is a frame of its own, so a reader
needs only one record in memory. Payloads that occur more than once are stored once, as a ``response``; the other
records are ``revisit`` records that refer to it.

The reader accepts archives of other writers too. It checks each record's version line, mandatory headers, lengths and
payload digest, and reports what is wrong beside the record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.files import new_file, open_file
from starmart.llm.tables import keep
from starmart.session import new_run_folder

SKIPPABLE = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLES = 400
CHUNK = 128 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANDATORY = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORDS = ("path string, record_type string, record_id string, refers_to string, target_uri string, payload_bytes long, "
           "payload_digest string, payload binary, problem string")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, uri: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One record; a revisit of the record named ``first`` when that is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(uri or name, safe=':/?#[]@!$&()*+,;=%~-._' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        *([f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{first}>"] if first else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or none where the samples are too few or too small to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, id_col: str = "page_id", uri: str = "url", payload: str = "html", least_bytes: int = 0,
                   date: str | None = None) -> DataFrame:
    """Write a record for every page and return the archives: ``path`` and number of ``records``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is the response, also when
    its row is repeated; pages without id come last. Null payloads are empty. Records are named
    ``urn:page:<id>:<row number>``. Other columns are not stored. An empty table gives no archive.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri).cast("string").alias("uri"), body.alias("payload"))
    rows = keep(rows.withColumns({"digest": F.unhex(F.sha1("payload")), "row": F.monotonically_increasing_id()}), "pages")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    shared = rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    shared = keep(shared.filter("n > 1").select(F.col("digest").alias("shared"), "first"), "page-copies")

    def name(id_: str, row: str) -> Column:
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.url_encode(F.col(id_).cast("string")), F.lit("")), row)

    placed = rows.join(shared, rows["digest"] == shared["shared"], "left")
    revisits = F.when(F.col("first.row") != F.col("row"), name("first.id", "first.row"))
    placed = placed.select(name("id", "row").alias("name"), revisits.alias("first"), "uri", "payload")
    folder = new_run_folder(pages.sparkSession, "archives")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next((b for b in batches if len(b)), None)
        if batch is None:
            return
        trained = dictionary([p[:CHUNK] for p in batch["payload"][:DICTIONARY_SAMPLES]])
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        n = 0
        with new_file(folder, ".warc.zst") as (path, stream):
            stream.write(struct.pack("<II", SKIPPABLE, len(trained)) + trained)
            while batch is not None:
                for page, first, uri_, body_ in zip(batch["name"], batch["first"], batch["uri"], batch["payload"]):
                    stream.write(packer.compress(record(page, uri_, body_, first, date)))
                n += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "records": [n]})

    return keep(placed.mapInPandas(write, "path string, records long"), "archive-list")


def frames(stream: NativeFile) -> Iterator[tuple[bytes, str | None]]:
    """Content of every frame, with a problem where one is damaged; nothing can be read after that."""
    data = stream.read(CHUNK)
    trained = None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == SKIPPABLE:
        size = struct.unpack_from("<I", data, 4)[0]
        while len(data) < 8 + size and (more := stream.read(8 + size - len(data))):
            data += more
        found, data = data[8:8 + size], data[8 + size:]
        if found.startswith(ZSTD_MAGIC):
            found = zstandard.ZstdDecompressor().decompressobj().decompress(found)
        trained = zstandard.ZstdCompressionDict(found) if found else None
    reader = zstandard.ZstdDecompressor(dict_data=trained)
    while data or (data := stream.read(CHUNK)):
        frame, parts = reader.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                data = stream.read(CHUNK)
                if not data:
                    yield b"".join(parts), "archive ends inside a record"
                    return
        except zstandard.ZstdError:
            yield b"".join(parts), "damaged frame"
            return
        data = frame.unused_data
        yield b"".join(parts), None


def headers_of(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {key.strip().lower(): value.strip() for key, _, value in lines}


def parse(data: bytes, problem: str | None) -> dict:
    """Fields of a record, and the first problem found in it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = headers_of(head)
    block, end = rest[:-4], rest[-4:]
    is_http = headers.get("content-type", "").startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    told = headers_of(http).get("content-length", "") if is_http else str(len(payload))
    own = sha1_base32(payload)
    checks = (
        (not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")), "unknown version line"),
        (any(not headers.get(h) for h in MANDATORY), "missing header"),
        (end != b"\r\n\r\n" or headers.get("content-length") != str(len(block)), "wrong record length"),
        (kind == "response" and told not in ("", str(len(payload))), "wrong payload length"),
        (kind == "response" and digest not in ("", own), "wrong payload digest"),
    )
    revisit = kind == "revisit"
    return {
        "record_type": kind, "record_id": headers.get("warc-record-id", "").strip("<>"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "target_uri": headers.get("warc-target-uri"),
        "payload_bytes": int(told) if revisit and told.isdecimal() else len(payload),
        "payload_digest": digest if revisit else own, "payload": None if revisit else payload,
        "problem": problem or next((text for wrong, text in checks if wrong), None),
    }


def read_archives(archives: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the archives listed in ``path``, one task a file where possible.

    Revisits have no payload; their ``payload_bytes`` and ``payload_digest`` are those of the payload they refer to.
    ``problem`` is null for valid records.
    """
    names = [f.strip().split(" ")[0] for f in RECORDS.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows, held = [], 0
            with open_file(path) as stream:
                for data, problem in frames(stream):
                    rows.append({"path": path} | parse(data, problem))
                    held += len(data)
                    if held > batch_bytes:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, RECORDS)
