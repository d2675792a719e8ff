"""Token-id files: the ids of whole documents in id order, coded by ``idcoder``.

Layout, all numbers little-endian: ``IDS1`` and the vocabulary size (u32), then sections of whole documents. A section holds
the number of documents and blocks (u32 each), the documents' ids (i64), whether each is null (u8) and its number of token ids
(i64), then each block: number of ids, CRC-32 of the ids, bytes of data (u32 each), and the data.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.files import new_file, open_file
from starmart.llm.idcoder import LANES, decode_blocks, encode_blocks
from starmart.llm.tables import keep
from starmart.llm.tokens import encoder
from starmart.session import new_run_folder

MAGIC = b"IDS1"
BLOCK = 1024
SECTION = LANES * BLOCK


def write_section(stream: NativeFile, names: list, ids: list[bytes], vocabulary: int, block: int) -> None:
    blocks = encode_blocks(np.frombuffer(b"".join(ids), "<u4"), vocabulary, block)
    null = np.array([n is None for n in names], "u1")
    stream.write(struct.pack("<II", len(names), len(blocks)))
    stream.write(np.array([n or 0 for n in names], "<i8").tobytes() + null.tobytes() + np.array([len(i) // 4 for i in ids], "<i8").tobytes())
    for n, checksum, data in blocks:
        stream.write(struct.pack("<III", n, checksum, len(data)) + data)


def exactly(stream: NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("the file ends inside a section")
    return data


def read_sections(stream: NativeFile) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and token ids of each section."""
    magic, vocabulary = struct.unpack("<4sI", exactly(stream, 8))
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    while head := stream.read(8):
        n_docs, n_blocks = struct.unpack("<II", head)
        names = np.frombuffer(exactly(stream, 8 * n_docs), "<i8").tolist()
        null = exactly(stream, n_docs)
        lengths = np.frombuffer(exactly(stream, 8 * n_docs), "<i8")
        blocks = []
        for _ in range(n_blocks):
            n, checksum, size = struct.unpack("<III", exactly(stream, 12))
            blocks.append((n, checksum, exactly(stream, size)))
        ids = decode_blocks(blocks, vocabulary)
        yield [None if gone else name for name, gone in zip(names, null)], np.split(ids, np.cumsum(lengths)[:-1])


def write_ids(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", end_id: int = 0, block: int = BLOCK) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in order of a whole-number ``id_col``, nulls first.

    Returns the files: ``path``, ``position`` in that order and ``n_ids``. Null and empty texts are one end id; repeated rows are
    written as often as they occur. An empty table gives no file.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    folder = new_run_folder(docs.sparkSession, "token-ids")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = encoder(tokenizer, white_space=True), np.array([end_id], "<u4").tobytes()
        vocabulary = max(end_id + 1, words.tokenizer.get_vocab_size(with_added_tokens=True))
        documents = ((None if pd.isna(name) else int(name), body) for b in batches for name, body in zip(b["id"], b["text"]))
        first = next(documents, None)
        if first is None:
            return
        names, ids, held, total = [first[0]], [words.encode(first[1]) + end], 0, 0
        with new_file(folder, ".ids") as (path, stream):
            stream.write(struct.pack("<4sI", MAGIC, vocabulary))
            held = len(ids[0]) // 4
            for name, body in documents:
                if held >= SECTION:
                    write_section(stream, names, ids, vocabulary, block)
                    names, ids, held, total = [], [], 0, total + held
                names.append(name)
                ids.append(words.encode(body) + end)
                held += len(ids[-1]) // 4
            write_section(stream, names, ids, vocabulary, block)
        yield pd.DataFrame({"path": [path], "position": [TaskContext.get().partitionId()], "n_ids": [total + held]})

    return keep(ordered.mapInPandas(write, "path string, position long, n_ids long"), "token-id-files")


def read_ids(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files of ``write_ids``: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` and ``ids`` (binary, little-endian 32-bit). Damaged files raise an error."""
    before = F.sum("n_ids").over(Window.orderBy("position")) - F.col("n_ids")  # one row a file
    placed = files.select("path", before.alias("start")).repartition(max(1, files.count()))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start in (row for b in batches for row in zip(b["path"], b["start"])):
            with open_file(path) as stream:
                for names, ids in read_sections(stream):
                    for at in range(0, len(names), 1000):
                        part = [i.tobytes() for i in ids[at:at + 1000]]
                        sizes = np.array([len(i) // 4 for i in part])
                        yield pd.DataFrame({
                            "id": pd.array(names[at:at + 1000], "Int64"), "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                            "ids_crc32": [zlib.crc32(i) for i in part], "ids": part})
                        start += int(sizes.sum())

    found = placed.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return found.withColumnRenamed("id", id_col)
