"""Token ids of whole documents in patched frame-of-reference blocks.

A document's ids are cut into blocks.  Each block stores its minimum, the ids'
distances from it packed at a width that suits most of them, and a list of
exceptions for the rest.  An index of block starts lets a reader unpack any
block alone.  Layout of a document, all numbers little-endian:

    u32 number of ids, u32 number of blocks, u32 start of each block
    block: u32 ids, u32 minimum, u8 width in bits, u32 exceptions,
           u16 place and u32 distance of each exception, packed distances
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm.common import short_batches, text_runs

BLOCK_IDS = 4096
#: Share of a block's ids, in percent, that its width must hold.
PERCENTILE = 97
HEAD = struct.Struct("<IIBI")
#: Words, and pieces of them, whose ids a worker remembers before it starts afresh.  Fewer take less memory and more time.
REMEMBERED = 1_000_000
#: Bytes of text that are split into words at once.
SLICE_BYTES = 1_000_000


def pack_block(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block; ``ids`` holds 1 to 65,536 unsigned 32-bit integers."""
    least = int(ids.min())
    over = ids - np.uint32(least)
    at = min(len(over) - 1, int(len(over) * percentile / 100))
    width = int(np.partition(over, at)[at]).bit_length()
    places = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(over.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]
    return b"".join(
        (HEAD.pack(len(ids), least, width, len(places)), places.astype("<u2").tobytes(), over[places].astype("<u4").tobytes(),
         np.packbits(bits).tobytes())
    )


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    n, least, width, odd = HEAD.unpack_from(data, start)
    start += HEAD.size
    places = np.frombuffer(data, "<u2", odd, start)
    values = np.frombuffer(data, "<u4", odd, start + 2 * odd)
    packed = np.frombuffer(data, np.uint8, (n * width + 7) // 8, start + 6 * odd)
    bits = np.zeros((n, 32), np.uint8)
    if width:
        bits[:, 32 - width :] = np.unpackbits(packed, count=n * width).reshape(n, width)
    over = np.packbits(bits).view(">u4").astype(np.uint32)
    over[places] = values
    return over + np.uint32(least)


def pack_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS, percentile: float = PERCENTILE) -> bytes:
    blocks = [pack_block(ids[i : i + block_ids], percentile) for i in range(0, len(ids), block_ids)]
    first = 8 + 4 * len(blocks)
    starts = np.cumsum([first, *map(len, blocks)])[:-1]
    return struct.pack("<II", len(ids), len(blocks)) + starts.astype("<u4").tobytes() + b"".join(blocks)


def unpack_ids(data: bytes) -> np.ndarray:
    _, n = struct.unpack_from("<II", data)
    blocks = [unpack_block(data, int(s)) for s in np.frombuffer(data, "<u4", n, 8)]
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


class Remembered(dict):
    """Values of a function that are computed once, until there are too many."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words and of their pieces.

    It suits byte-level tokenizers that drop white space and never join
    characters across it.  A word is normalised and cut into pieces as the
    tokenizer does it, and its model encodes each new piece once.
    """

    def __init__(self, model: str, remembered: int = REMEMBERED):
        self.tokenizer = Tokenizer.from_str(model)
        parts = json.loads(model)
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = [x["content"] for x in parts["added_tokens"]]
        self.letters = Remembered(self._letters, remembered)
        self.pieces = Remembered(self._piece_ids, remembered)
        self.words = Remembered(self._word_ids, 7 * remembered // 10)

    def _letters(self, character: str) -> str:
        """The letters that stand for the bytes of ``character`` in the model."""
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(character))

    def _piece_ids(self, piece: str) -> bytes:
        found = self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, piece)))
        return struct.pack(f"<{len(found)}I", *[x.id for x in found])

    def _word_ids(self, word: bytes) -> bytes:
        text = word.decode()
        text = text.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(text)
        if text.isalpha():
            return self.pieces[text]
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if any(x in text for x in self.added):
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            else:
                yield np.frombuffer(b"".join(map(self.words.__getitem__, text.encode().split())), "<u4")


@lru_cache(maxsize=1)
def worker_encoder(model: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(model, remembered)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(docs: DataFrame, tokenizer_file: str, end_id: int, bounds: list, remembered: int) -> DataFrame:
    """``doc_id``, ``place``, ``n_tokens``, ``blocks`` and ``file``, the number of ``bounds`` up to its place, of every row of ``docs``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value, remembered)
        for batch in batches:
            for start, end in text_runs(batch["text"], SLICE_BYTES):
                part = batch.slice(start, end - start)
                ids = [np.append(x, np.uint32(end_id)) for x in encoder.encode([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["place"], pa.array(map(len, ids), pa.int64()), pa.array(map(pack_ids, ids), pa.binary()),
                     pa.array([0 if i is None else bisect_right(bounds, i) for i in part["place"].to_pylist()], pa.int32())],
                    ["doc_id", "place", "n_tokens", "blocks", "file"],
                )

    kind, order = (docs.schema[c].dataType.simpleString() for c in ("doc_id", "place"))
    return docs.mapInArrow(pack, f"doc_id {kind}, place {order}, n_tokens long, blocks binary, file int")


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``offset``, the number of ids before each document in its file."""
    before = 0
    for batch in batches:
        sums = np.cumsum(batch["n_tokens"].to_numpy()) + before
        if len(sums):
            yield batch.append_column("offset", pa.array(sums - batch["n_tokens"].to_numpy()))
            before = int(sums[-1])


def write_token_files(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", tokenizer_file: str | None = None, end_id: int = 2,
    order: str | None = None, remembered: int = REMEMBERED,
) -> None:
    """Writes the token ids of every row of ``docs`` to a new folder ``path``, ordered by the column ``order`` or else by id.

    Both are numbers.  Each document ends with ``end_id``.  A null text counts as empty.  Nulls
    come first; rows at the same place stand in order of id, length and content.
    Only packed ids are moved between tasks.  Other columns of ``docs`` are not read.
    """
    short_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(order or doc_id).alias("place"), F.col(text).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The places alone give the files' bounds, so that no text is encoded twice.
    cuts = rows.agg(F.percentile_approx("place", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    bounds = sorted(set(cuts))
    packed = packed_documents(rows, tokenizer_file or default_tokenizer(), end_id, bounds, remembered)
    ordered = packed.repartitionById(len(bounds) + 1, F.col("file")).sortWithinPartitions("place", "doc_id", "n_tokens", "blocks").drop("place")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema)
    ordered.mapInArrow(numbered, f"{kinds}, offset long").write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and packed ``blocks`` of every document in ``path``."""
    rows = spark.read.parquet(path)
    # One row per file: a bounded broadcast.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(files), "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "blocks")


def unpacked_facts():
    """A column function that gives number and CRC-32 of the ids that packed blocks unpack to."""

    @F.arrow_udf("struct<n_tokens:long,ids_crc32:long>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [(len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for ids in (unpack_ids(x.as_py()) for x in batch)]
            columns = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_crc32"])

    return of
