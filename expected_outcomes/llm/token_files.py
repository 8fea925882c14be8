"""Token ids in Arrow files of equal-length sequences, for training to read in place.

A file is in Arrow's IPC file format. Every row is a sequence: a fixed-size list
of ids, and a mask of the same length that is 0 on padding, 1 on ids and 2 on the
last id of a document. So the place of any id follows from its number, and a
mapped file gives NumPy views of ids and masks without copying or parsing. The
mask also tells documents apart where the end id stands in a text as well.

Documents lie in ascending order of their ids, across files too. None reaches from
one file into the next, so files can be written and read by themselves; only the
last sequence of a file is padded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from expected_outcomes.sources.storage import materialize

#: Ids in a sequence, and sequences in one batch of a file.
SEQUENCE_IDS, BATCH_SEQUENCES = 2048, 256
#: A file ends with the document that brings it to this many ids.
FILE_IDS = 1 << 23
#: Distinct words whose ids a task remembers, which bounds its memory.
KNOWN_WORDS = 1 << 19
#: What an Arrow file starts and ends with.
MAGIC = "ARROW1"

_DOCUMENT = "part long, number long, place long, id long, first long, n_tokens long, ids binary"


#: Steps of the tokenizers that can be used: lower case, words of letters, single digits and words of other characters.
_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
#: Letters, then marks: two words for the tokenizer. All others go through all of its steps.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: Bytes that byte-level vocabularies write as characters from 256 on, in order.
_UNPRINTABLE = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer that drops white space, so
    that what stands between blanks can be encoded apart."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if any(spec[name] != steps for name, steps in _STEPS.items()):
        raise ValueError("only byte-level BPE over lower-case words without white space is supported")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or set(t["content"]) & set(" \n") for t in spec["added_tokens"]):
        raise ValueError("added tokens that take in white space are not supported")
    spec["truncation"] = spec["padding"] = None
    return json.dumps(spec)


def id_type(tokenizer: str, end: int) -> np.dtype:
    """The smallest unsigned type that holds every id."""
    spec = json.loads(tokenizer)
    largest = max(end, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def _encoder(tokenizer: str, kind: np.dtype):
    """A function from a text to the bytes of its ids; it encodes a word once and remembers it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    bpe, known, parts = Tokenizer.from_str(tokenizer), {}, {}
    find = bpe.model.tokenize

    def part(word: str) -> bytes:
        ids = parts[word] = array(kind.char, [t.id for t in find(word.encode().decode("latin-1").translate(_UNPRINTABLE))]).tobytes()
        return ids

    def look_up(words: set[str]) -> None:
        others = []
        for word in words:
            if plain := _PLAIN.fullmatch(word):
                letters, marks = plain.groups()
                letters = letters.lower()
                ids = parts.get(letters) or part(letters)
                known[word] = ids + (parts.get(marks) or part(marks)) if marks else ids
            else:
                others.append(word)
        known.update(zip(others, (array(kind.char, e.ids).tobytes() for e in bpe.encode_batch_fast(others, add_special_tokens=False))))

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            parts.clear()
            new = set(words)
        look_up(new)
        return b"".join(map(known.__getitem__, words))

    return encode


def file_bytes(ids: np.ndarray, sizes: np.ndarray, documents: list, place: dict[str, int], length: int) -> bytes:
    """An Arrow file of documents that lie one after another in `ids`, each of `sizes` ids."""
    rows = max(1, -(-len(ids) // length))
    padded, mask = np.zeros(rows * length, dtype=ids.dtype), np.zeros(rows * length, dtype=np.uint8)
    padded[:len(ids)], mask[:len(ids)] = ids, 1
    last = np.cumsum(sizes) - 1
    mask[last] = 2
    # The ids of the documents that end in each sequence, in order.
    bounds = np.searchsorted(last, np.arange(rows + 1) * length).astype(np.int32)
    table = pa.table({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "documents": pa.ListArray.from_arrays(pa.array(bounds), pa.array(documents, pa.int64())),
    }).replace_schema_metadata({k: str(v) for k, v in (place | {"ids": len(ids)}).items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, tokenizer: str, end: int, path: str, id_column: str = "doc_id", text_column: str = "text",
                      length: int = SEQUENCE_IDS, file_ids: int = FILE_IDS) -> None:
    """Encode every text, append the id `end` to each, and write Arrow files under `path`.

    `tokenizer` comes from `read_tokenizer`. Null texts count as empty and have just
    the end id. Rows without an id come first, rows that share one lie together in the
    order of their texts. An empty table gives no file. A file is written by Spark,
    so `path` can be on any storage that Spark writes to.
    """
    kind = id_type(tokenizer, end)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part, number = _encoder(tokenizer, kind), TaskContext.get().partitionId(), 0
        stop, held, documents, size = np.array([end], dtype=kind).tobytes(), [], [], 0

        def file() -> pa.RecordBatch:
            sizes = np.fromiter(map(len, held), dtype=np.int64, count=len(held)) // kind.itemsize
            whole = file_bytes(np.frombuffer(b"".join(held), dtype=kind), sizes, documents, {"part": part, "number": number}, length)
            # The writer ends each row with the magic.
            return pa.RecordBatch.from_pydict({"value": pa.array([whole[:-len(MAGIC)]], pa.binary())})

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                held.append(encode(text.as_py() or "") + stop)
                documents.append(doc)
                size += len(held[-1])
                if size >= file_ids * kind.itemsize:
                    yield file()
                    number += 1
                    held, documents, size = [], [], 0
        if held:
            yield file()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    # As a string, bytes are written as they are; a file has one row.
    (ordered.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", MAGIC).option("maxRecordsPerFile", 1).text(path))


def open_sequences(source: str | bytes) -> pa.ipc.RecordBatchFileReader:
    """A token file, mapped into memory if it is given by its path."""
    return pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else pa.py_buffer(source))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence, as views of the file."""
    batch, row = file.get_batch(number // BATCH_SEQUENCES), number % BATCH_SEQUENCES
    return tuple(batch[name][row].values.to_numpy() for name in ("ids", "mask"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            file = pa.ipc.open_file(content.as_buffer())
            place = {k.decode(): int(v) for k, v in file.schema.metadata.items()}
            first, open_ids, number = 0, [], 0
            for i in range(file.num_record_batches):
                found = file.get_batch(i)
                ids, mask = (found[name].flatten().to_numpy() for name in ("ids", "mask"))
                cuts = np.flatnonzero(mask == 2) + 1
                parts = np.split(ids[:np.count_nonzero(mask)], cuts)
                open_ids.append(parts[0])
                rows = []
                for document, following in zip(found["documents"].flatten(), parts[1:]):
                    whole = np.concatenate(open_ids)
                    rows.append((place["part"], place["number"], number, document.as_py(), first, len(whole), whole.astype("<u4").tobytes()))
                    first, open_ids, number = first + len(whole), [following], number + 1
                names = [c.split()[0] for c in _DOCUMENT.split(", ")]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = [pa.ipc.open_file(content.as_buffer()).schema.metadata for content in batch["content"]]
        yield pa.RecordBatch.from_pydict({k: pa.array([int(p[k.encode()]) for p in places], pa.int64()) for k in ("part", "number", "ids")})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) per document of the files under `path`.

    `start` counts the ids of all documents before it, `ids` are its own as
    little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").load(path).select("content")
    totals = materialize(files.mapInArrow(_sizes, "part long, number long, ids long"), "token-file-sizes")
    # One row per file, whatever the number of documents.
    before = F.sum("ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", "number", F.coalesce(before, F.lit(0)).alias("before"))
    return files.mapInArrow(_documents, _DOCUMENT).join(starts, ["part", "number"]).select(
        "id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
