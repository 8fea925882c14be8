"""Byte-pair encoding over a table of distinct words, and decoding by pieces.

Texts are read once and cut into words at places that no tokenizer rule looks
across. Documents that lie together form a block; a block stores each of its
words once and its documents as numbers of those words. Words are dealt into
groups by their hash, and each block packs its words of a group together. The
distinct words of a group are encoded once each, their ids are joined back to
the words' positions, and every block turns its documents' numbers into ids. The
table of blocks is bucketed, so that only packed words and ids are shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from expected_outcomes.sources.storage import run_folder

#: Characters of text in a block, which bounds what a task holds at a time. A
#: longer document is a block of its own.
BLOCK_CHARS = 1 << 23
#: Groups that words are dealt into by their hash, at least.
WORD_GROUPS = 256
#: Distinct words whose ids a task remembers, which bounds its memory. A task
#: that meets more forgets them and starts anew.
KNOWN_WORDS = 1 << 20

# Letters and digits, ASCII punctuation but for the apostrophe of contractions,
# and every character that some definition of white space includes.
_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_MAYBE_SPACE = "\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -‏    ⁠　﻿"
_SPACE = " \\t\\n\\r" + _MAYBE_SPACE
_WORD = (rf" ?[{_LETTERS}]++(?=[{_MARKS} \t\n\r]|\Z)| ?[{_MARKS}]++(?=[{_LETTERS} \t\n\r]|\Z)|\n(?=[{_LETTERS}])"
         rf"|(?:[{_SPACE}]+[^{_SPACE}]*|[^{_SPACE}]+)(?:[{_MAYBE_SPACE}][{_SPACE}]*[^{_SPACE}]*)*")


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer whose added tokens and split
    rule let words be encoded apart."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
        raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in their surroundings are not supported")
    spec["truncation"] = spec["padding"] = None
    return json.dumps(spec)


def words_of(text: str, added: re.Pattern | None) -> list[str]:
    """Cut a text into words that can be encoded one by one. Joined, they are the text."""
    find = re.compile(_WORD).findall
    if not added or not added.search(text):
        return find(text)
    return [w for i, part in enumerate(added.split(text)) for w in ([part] if i % 2 else find(part))]


def _added(tokenizer: str) -> re.Pattern | None:
    tokens = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, tokens)) + ")") if tokens else None


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, all lowest bytes first, which makes them much smaller."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _blocks(docs: DataFrame, tokenizer: str, groups: int, block_chars: int) -> DataFrame:
    """(block, doc, codes, group, words): a row per document with the numbers of
    its words; per block, a row with the group of each number and no words, and a
    row per group with its words in the order of their numbers."""
    added = _added(tokenizer)
    schema = StructType([StructField("block", LongType()), StructField("doc", docs.schema["doc"].dataType),
                         StructField("codes", BinaryType()), StructField("group", IntegerType()),
                         StructField("words", BinaryType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, numbers, size = TaskContext.get().partitionId() << 33, {}, 0

        def rows(docs: pa.Array, codes: list, group: list, words: list) -> pa.RecordBatch:
            n = len(codes)
            return pa.RecordBatch.from_arrays(
                [pa.array([block] * n, pa.int64()), docs, pa.array(codes, pa.binary()), pa.array(group, pa.int32()),
                 pa.array(words, pa.binary())], schema.names)

        def words(like: pa.DataType) -> pa.RecordBatch:
            group_of = np.fromiter((zlib.crc32(w.encode()) % groups for w in numbers), dtype="<u4", count=len(numbers))
            order, held = np.argsort(group_of, kind="stable"), list(numbers)
            cuts = np.flatnonzero(np.diff(group_of[order])) + 1
            parts = np.split(order, cuts) if held else []
            packed = [zlib.compress(json.dumps([held[i] for i in part], ensure_ascii=False, separators=(",", ":")).encode())
                      for part in parts]
            return rows(pa.nulls(1 + len(parts), like), [_packed(group_of)] + [None] * len(parts),
                        [None, *(int(group_of[part[0]]) for part in parts)], [None, *packed])

        for batch in batches:
            docs, texts, begin, codes = batch["doc"], batch["text"], 0, []
            for i in range(len(texts)):
                text = texts[i].as_py() or ""
                found = words_of(text, added)
                held = [numbers.setdefault(w, len(numbers)) for w in found]
                codes.append(_packed(np.array(held, dtype="<u4")))
                size += len(text)
                if size >= block_chars or i == len(texts) - 1:
                    n = len(codes)
                    yield rows(docs.slice(begin, n), codes, [-1] * n, [None] * n)
                    begin, codes = i + 1, []
                    if size >= block_chars:
                        yield words(docs.type)
                        block, numbers, size = block + 1, {}, 0
        if numbers:
            yield words(docs.type)

    return docs.mapInArrow(number, schema)


def encode_words(words: DataFrame, tokenizer: str, partitions: int) -> DataFrame:
    """(of, group, counts, ids) for the rows (of, group, words): how many ids each
    word has, and the ids.

    A group's words lie together in one task, which encodes each distinct word once. A
    block has a word once at most, which keeps frequent words from piling up.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        bpe, known, last = Tokenizer.from_str(tokenizer), {}, None
        for batch in batches:
            counts, ids = [], []
            for group, packed in zip(batch["group"].to_pylist(), batch["words"]):
                held = json.loads(zlib.decompress(packed.as_py()))
                if group != last or len(known) > KNOWN_WORDS:
                    known.clear()
                    last = group
                new = [w for w in held if w not in known]
                known.update(zip(new, (np.array(e.ids, dtype="<u4").tobytes() for e in bpe.encode_batch_fast(new, add_special_tokens=False))))
                found = [known[w] for w in held]
                counts.append(_packed(np.fromiter(map(len, found), dtype="<u4", count=len(found)) // 4))
                ids.append(_packed(np.frombuffer(b"".join(found), dtype="<u4")))
            yield pa.RecordBatch.from_arrays([batch["of"], batch["group"], pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                                             ["of", "group", "counts", "ids"])

    dealt = words.repartitionById(partitions, F.col("group") % partitions).sortWithinPartitions("group")
    return dealt.mapInArrow(
        encode, "of long, group int, counts binary, ids binary")


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, in one row."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _assemble(coded: pa.Table, ids: pa.Table) -> pa.Table:
    """Replace the word numbers of a block's documents by the words' ids."""
    ids = ids.sort_by("group")
    counts, flat = (np.concatenate([np.zeros(0, "<u4"), *map(_unpacked, ids[c].to_pylist())]) for c in ("counts", "ids"))
    of_block = pc.is_null(coded["group"])
    groups = coded.filter(of_block)["codes"].to_pylist()
    coded = coded.filter(pc.invert(of_block))
    order = np.argsort(_unpacked(groups[0]), kind="stable") if groups else np.zeros(0, dtype=np.int64)
    start, length = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
    start[order], length[order] = np.cumsum(counts, dtype=np.int64) - counts, counts
    found = []
    for packed in coded["codes"].to_pylist():
        codes = _unpacked(packed)
        found.append(flat[_ranges(start[codes], length[codes])].astype(np.int32))
    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
    values = pa.array(np.concatenate(found) if found else np.zeros(0, dtype=np.int32), pa.int32())
    return pa.table({"doc": coded["doc"], "ids": pa.ListArray.from_arrays(pa.array(offsets), values)})


def encode(docs: DataFrame, tokenizer: str, doc: Column, text_column: str = "text",
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc, ids) per row: what to carry along and the text's token ids.

    `tokenizer` comes from `read_tokenizer`. The ids are those of the
    tokenizers library without special tokens added; null and empty texts
    have none. Added tokens that stand in a text are recognised.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = partitions * -(-WORD_GROUPS // partitions)
    texts = docs.select(doc.alias("doc"), F.col(text_column).alias("text"))
    blocks = _bucketed(_blocks(texts, tokenizer, groups, block_chars), partitions)
    words = blocks.where("words is not null").select(F.col("block").alias("of"), "group", "words")
    coded = blocks.where("codes is not null").select("block", "doc", "codes", "group")
    schema = StructType([coded.schema["doc"], StructField("ids", ArrayType(IntegerType()))])
    return coded.groupBy("block").cogroup(encode_words(words, tokenizer, partitions).groupBy("of")).applyInArrow(_assemble, schema)


def _bucketed(blocks: DataFrame, buckets: int) -> DataFrame:
    """Write the blocks to the shared folder, bucketed by block, and read them
    back. The returned frame holds on to the files, not to the catalog entry."""
    spark, path = blocks.sparkSession, run_folder(blocks.sparkSession, "word-blocks")
    name = "word_blocks_" + path.rpartition("/")[2]
    (blocks.write.bucketBy(buckets, "block")
     .option("path", path).option("compression", "zstd").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def pieces_of(tokenizer: str) -> list[bytes]:
    """The bytes each id stands for, by id."""
    spec = json.loads(tokenizer)
    # Byte-level vocabularies write printable bytes as themselves and the
    # others as characters from 256 on, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [b""] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        known = all(c in byte for c in piece)
        out[i] = bytes(byte[c] for c in piece) if known else piece.encode()
    return out


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids, special tokens included. The table of pieces
    is as small as the vocabulary, so each task joins it in place."""
    pieces = pa.array(pieces_of(tokenizer), pa.large_binary())

    def text_of(one: pa.Array | None) -> str:
        if not one:
            return ""
        found = pieces.take(one)
        end = np.frombuffer(found.buffers()[1], dtype=np.int64, count=len(found) + 1)[-1]
        return str(memoryview(found.buffers()[2] or b"")[:end], "utf-8", "replace")

    # One text at a time: the pieces of a whole batch take many times its size.
    @F.arrow_udf("string")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([text_of(one.values) for one in lists], pa.string())

    return joined(ids)
