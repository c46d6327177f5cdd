"""Write token ids as length-delimited binary records with an offset index.

Record (numbers are little-endian)::

    uint64 length of the payload
    uint32 masked CRC-32 of the eight length bytes
    payload: uint8 has_id, int64 document id, uint8 bytes per token id, token ids
    uint32 masked CRC-32 of the payload
    uint8  line feed, which ends the record

The checksum is masked as ``((crc >> 15 | crc << 17) + 0xa282ead8) mod 2**32``,
so that a checksum over data that holds checksums stays useful. Spark's own
writer stores the records, so any file system that Spark writes to will do and
a task that is run again leaves one copy. The index is a Parquet table with one
row per record; a reader that shuffles picks rows of it and seeks to their
offsets.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import types
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEAD = "<QI"
OWNER = "<BqB"
CHECK = "<I"
MARK = "\x00"
INDEX = "part string, record int, doc_id bigint, offset bigint, length bigint, part_start bigint, n_tokens bigint, ids_crc32 bigint"

INDEX_SCHEMA = pa.schema(
    [("part", pa.string()), ("record", pa.int32()), *((c, pa.int64()) for c in ("doc_id", "offset", "length", "part_start", "n_tokens", "ids_crc32"))]
)

# White space as Unicode has it; Python's \s also takes four control characters.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
PIECE = re.compile(rf" ?{OTHER}+|{SPACE}+(?!{OTHER})|{SPACE}+")
# Texts with such white space can't be cut at single blanks and line feeds.
ODD_SPACE = r"[\t\x0B-\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[ \n]{3}|[ \n]{2}\z"
# Byte-level tokenizers always cut here. Letters that any version of Unicode has are enough.
WORD_END = r"([0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([!-/:-@\[-`{-~])"


def masked(crc: int) -> int:
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record."""
    payload = struct.pack(OWNER, doc_id is not None, doc_id or 0, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(CHECK, masked(zlib.crc32(length))), payload, struct.pack(CHECK, masked(zlib.crc32(payload))), b"\n"))


def unframe(data: memoryview, at: int = 0) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """(offset, length, document id, token ids) of the records of a file, checksums verified."""
    while at < len(data):
        length, check = struct.unpack_from(HEAD, data, at)
        start, end = at + struct.calcsize(HEAD), at + struct.calcsize(HEAD) + length
        if masked(zlib.crc32(data[at : at + 8])) != check:
            raise ValueError(f"damaged length at offset {at}")
        if masked(zlib.crc32(data[start:end])) != struct.unpack_from(CHECK, data, end)[0]:
            raise ValueError(f"damaged payload at offset {at}")
        has_id, doc_id, width = struct.unpack_from(OWNER, data, start)
        yield at, end + 5 - at, doc_id if has_id else None, np.frombuffer(data[start + struct.calcsize(OWNER) : end], f"<u{width}")
        at = end + 5


class Encoder:
    """Token ids of texts, packed, each distinct word encoded once.

    Byte-level tokenizers encode every word with the blank before it by itself,
    so a text is cut there, and before punctuation that follows a word, and the
    pieces are looked up. Other tokenizers, and texts that hold a special token,
    are encoded whole. At most ``remembered`` words are kept, about 200 bytes
    each; those not met for long go first.
    """

    def __init__(self, tokenizer_json: str, end_id: int, remembered: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        made = json.loads(tokenizer_json)
        split = made.get("pre_tokenizer") or {}
        byte_level = (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
        self.by_word = byte_level and made.get("normalizer") is None
        self.whole = [MARK, *(t["content"] for t in made.get("added_tokens", []))]
        self.width = 2 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        self.end = self.pack([end_id])
        self.line_feed = self.encode(["\n"])[0]
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remembered = remembered

    def pack(self, ids: list[int]) -> bytes:
        packed = array("H" if self.width == 2 else "I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self.pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed ids of words without white space, but for a blank before some.

        Many words are encoded as one text, a line feed between them, since
        every call costs more than a word does.
        """
        groups = [words[i : i + 100] for i in range(0, len(words), 100)]
        out: list[bytes] = []
        for group, packed in zip(groups, self.encode(["\n".join(g) for g in groups])):
            ids = np.frombuffer(packed, f"<u{self.width}")
            ends = np.flatnonzero(ids == int.from_bytes(self.line_feed, "little")) * self.width
            if len(self.line_feed) == self.width and len(ends) == len(group) - 1:
                starts = [0, *(ends + self.width).tolist()]
                out.extend(packed[a:b] for a, b in zip(starts, [*ends.tolist(), len(packed)]))
            else:  # the vocabulary has no line feed
                out.extend(self.encode(group))
        return out

    def cut(self, texts: list[str]) -> tuple[list[int], pa.ListArray]:
        """Positions of the texts and their words; a mark before a word says that no blank precedes it."""
        column = pa.array(texts, pa.string())
        odd = pc.match_substring_regex(column, ODD_SPACE)
        marked = pc.binary_join_element_wise(MARK, pc.replace_substring(column.filter(pc.invert(odd)), "\n", f" {MARK}\n {MARK}"), "")
        marked = pc.replace_substring_regex(marked, WORD_END, rf"\1 {MARK}\2")
        at = np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist()
        pieces = [[p[1:] if p[0] == " " and len(p) > 1 and not p.isspace() else MARK + p for p in PIECE.findall(texts[i])] for i in at]
        words = pa.concat_arrays([pc.split_pattern(marked, " "), pa.array(pieces, pa.list_(pa.string()))])
        return np.flatnonzero(~odd.to_numpy(zero_copy_only=False)).tolist() + at, words

    def look_up(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct words; those not remembered are encoded."""
        if len(self.memo) > self.remembered // 2:
            self.memo, self.older = {}, self.memo
        known = [*map(self.memo.get, words)]
        unseen = [w for w, ids in zip(words, known) if ids is None]
        self.memo.update((w, self.older[w]) for w in unseen if w in self.older)
        new = [w for w in unseen if w not in self.memo]
        blank = [w for w in new if not w or w[0] == MARK and not w[1:2].strip()]
        self.memo.update(zip(blank, self.encode([w[1:] or " " * (not w) for w in blank])))
        filled = [w for w in new if w not in self.memo]
        self.memo.update(zip(filled, self.encode_words([w[1:] if w[0] == MARK else " " + w for w in filled])))
        return [self.memo[w] if ids is None else ids for w, ids in zip(words, known)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, the end id last."""
        out = [b""] * len(texts)
        whole = [not self.by_word or any(s in t for s in self.whole) for t in texts]
        by_word, rest = ([i for i, w in enumerate(whole) if w == wanted] for wanted in (False, True))
        at, cut = self.cut([texts[i] for i in by_word])
        words = cut.values.dictionary_encode()
        ids = pa.array(self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(words.indices)
        for i, joined in zip(at, pc.binary_join(pa.ListArray.from_arrays(cut.offsets, ids), b"").to_pylist()):
            out[by_word[i]] = joined
        for i, joined in zip(rest, self.encode([texts[i] for i in rest])):
            out[i] = joined
        return [joined + self.end for joined in out]


def slices(batch: pa.RecordBatch, text: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text in column number ``text``, which bounds the memory of a task."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def worker_encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """The encoder of this Python worker, which keeps its words from one task to the next.

    It hangs on a module of its own, since the functions of a task, and their
    globals, arrive anew with every task.
    """
    kept = sys.modules.setdefault("_token_encoder_of_worker", types.ModuleType("_token_encoder_of_worker"))
    made_from = (tokenizer_json, end_id)
    if getattr(kept, "made_from", None) != made_from:
        kept.encoder, kept.made_from = Encoder(tokenizer_json, end_id), made_from
    return kept.encoder


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_mb: int = 32,
) -> None:
    """Encode every document and write ``folder/records`` and ``folder/index``.

    Records stand in ascending order of document id (nulls first, equal ids in a
    fixed order), across files in the order of their numbers. Null and empty texts give
    a record that holds the end id only. ``file_mb`` is the text per file; a
    file is read back as one value, so it bounds the memory of a reader.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        encoder = worker_encoder(shared.value, end_id)
        for batch in batches:
            for part in slices(batch, 1):
                ids = encoder([t or "" for t in part.column(1).to_pylist()])
                records = [frame(d, i, encoder.width) for d, i in zip(part.column(0).to_pylist(), ids)]
                # Spark's text writer ends each record with the line feed
                yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # the ends of the ranges are sampled to the driver: ids and hashes, no texts
    keyed = texts.withColumn("hash", F.xxhash64("text"))
    ordered = keyed.repartitionByRange(int(size // (file_mb << 20)) + 1, "id", "hash").sortWithinPartitions("id", "hash", "text").select("id", "text")
    records = ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\n").text(f"{folder}/records")
    scan_records(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def scan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records back, verify their checksums and return their places in the files."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, start = [], 0
                for n, (offset, length, doc_id, ids) in enumerate(unframe(memoryview(content.as_buffer()))):
                    rows.append((path.as_py(), n, doc_id, offset, length, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(INDEX_SCHEMA.names, r)) for r in rows], INDEX_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/records")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("part"), "content").mapInArrow(scan, INDEX)


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index with ``start``: the number of ids in all records before."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))  # one row per file
    number = F.regexp_extract("part", r"part-(\d+)", 1).cast("bigint")  # as text, part-100000 comes before part-99999
    before = F.sum("ids").over(Window.orderBy(number, "part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start")
