"""Byte-level BPE over a corpus: each distinct word is encoded once.

Texts are split into pre-tokens, and a block of documents is held as its
distinct words plus, for each document, the positions of those words. The
words are shuffled by their hash, so equal words of all blocks meet in one
task, which encodes each once. Their ids then go back to their blocks and are
put together by position. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

#: The split pattern of the vocabulary; one match is one pre-token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same with white space named as a Unicode property, since ``\s`` differs between libraries.
SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}")
                      .replace(r"\s", r"\p{White_Space}"))
#: Characters after which a block is closed.
BLOCK_CHARS = 16_000_000
#: Words put together at a time; a longer document is put together alone.
SLICE_WORDS = 500_000
#: Distinct words that an encoding task remembers.
REMEMBERED = 1 << 20
PACKER = pa.Codec("zstd", compression_level=6)
ROW = "block string, bucket int, ids array<long>, sizes array<int>, words array<binary>, data binary"
ARROW_ROW = pa.schema([("block", pa.string()), ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())),
                       ("sizes", pa.list_(pa.int32())), ("words", pa.list_(pa.binary())), ("data", pa.binary())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack(numbers: np.ndarray) -> bytes:
    """Compress 32-bit numbers, most of them small, byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return PACKER.compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after the other."""
    ends = np.cumsum(sizes)
    shift = np.repeat(starts - (ends - sizes), sizes)
    return values[np.arange(len(shift)) + shift]


def _block_rows(block: str, ids: list, places: list[np.ndarray], index: dict[str, int], buckets: int) -> Iterator[dict]:
    spelled = [w.encode() for w in index]
    bucket = np.fromiter((zlib.crc32(w) % buckets for w in spelled), np.int32, len(spelled))
    order = np.array(sorted(range(len(spelled)), key=lambda i: (bucket[i], spelled[i])), np.int64)  # packs best
    flat = np.concatenate(places)
    rank = np.empty(len(order), np.int32)  # frequent words get small numbers, which pack well
    rank[np.argsort(-np.bincount(flat, minlength=len(order)), kind="stable")] = np.arange(len(order))
    yield {"block": block, "bucket": -1, "ids": ids, "sizes": [len(p) for p in places],
           "words": [pack(rank[order])], "data": pack(rank[flat])}
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(edges)):
        found = [spelled[i] for i in order[edges[k]:edges[k + 1]]]
        joined = b"".join(found)
        yield {"block": block, "bucket": int(k), "sizes": [len(found), len(joined)],
               "words": [pack(np.fromiter(map(len, found), np.int32, len(found)))],
               "data": PACKER.compress(joined, asbytes=True)}


def split_blocks(documents: DataFrame, buckets: int) -> DataFrame:
    """Blocks of documents: a row with word positions, and a row for each bucket of distinct words.

    The row with positions has bucket -1; its only entry in ``words`` is the
    packed number of each word, in the order of the buckets. The other rows hold
    their words joined and packed, with the packed lengths in ``words``.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple[list, list, defaultdict]:
            index: defaultdict = defaultdict()
            index.default_factory = index.__len__
            return [], [], index
        ids, places, index = fresh()
        # Named by place, so that a task run again after a loss makes the same blocks.
        names = (f"{TaskContext.get().partitionId()}-{k}" for k in itertools.count())
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = SPLIT.findall(text)
                places.append(np.fromiter(map(index.__getitem__, found), np.int32, len(found)))
                ids.append(doc_id)
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist(list(_block_rows(next(names), ids, places, index, buckets)), ARROW_ROW)
                    ids, places, index = fresh()
                    size = 0
        if ids:
            yield pa.RecordBatch.from_pylist(list(_block_rows(next(names), ids, places, index, buckets)), ARROW_ROW)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, ROW)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids in order) of every row.

    Give documents in a fixed order, such as a saved table, so that lost tasks can be
    repeated. Null and empty texts have no ids. Repeated rows come out as often as they
    came in, and rows without ``doc_id`` too.
    """
    spark = documents.sparkSession
    table = spark.sparkContext.broadcast(ranks)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table.value, special_tokens={})
        once = functools.lru_cache(REMEMBERED)(lambda word: library.encode_ordinary(word.decode()))
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["bucket"] >= 0:
                    n, size = row["sizes"]
                    ends = np.cumsum(unpack(row.pop("words")[0], n)).tolist()
                    joined = pa.decompress(row["data"], size, codec="zstd", asbytes=True)
                    found = [once(joined[a:b]) for a, b in zip([0, *ends], ends)]
                    flat = np.fromiter((i for x in found for i in x), np.int32)
                    sizes = np.fromiter(map(len, found), np.int32, len(found))
                    row |= {"sizes": [n, len(flat)], "words": [pack(sizes)], "data": pack(flat)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, ARROW_ROW)

    def assemble(block: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in block for row in batch.to_pylist()), key=lambda row: row["bucket"])
        docs, found = rows[0], rows[1:]
        sizes = np.concatenate([np.zeros(0, np.int32), *(unpack(r["words"][0], r["sizes"][0]) for r in found)])
        tokens = np.concatenate([np.zeros(0, np.int32), *(unpack(r["data"], r["sizes"][1]) for r in found)])
        ends = np.cumsum(np.array(docs["sizes"], np.int64))
        places = unpack(docs["data"], int(ends[-1]))
        rank = unpack(docs["words"][0], len(sizes))
        by_rank, starts = np.empty_like(sizes), np.empty_like(sizes)
        by_rank[rank], starts[rank] = sizes, np.cumsum(sizes) - sizes
        first = begin = 0
        while first < len(ends):  # whole documents, a bounded number of words at a time
            last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_WORDS, "right")))
            part = places[begin:ends[last - 1]]
            edges = np.concatenate(([0], np.cumsum(by_rank[part])))[np.concatenate(([0], ends[first:last] - begin))]
            flat = take_runs(tokens, starts[part], by_rank[part])
            yield pa.record_batch({"doc_id": pa.array(docs["ids"][first:last], pa.int64()),
                                   "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat, pa.int32()))})
            first, begin = last, int(ends[last - 1])

    encoded = (split_blocks(documents, buckets)
               .repartition(buckets, F.when(F.col("bucket") >= 0, F.col("bucket")).otherwise(F.hash("block")))
               .mapInArrow(encode_words, ROW))
    return encoded.groupBy("block").applyInArrow(assemble, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column ``bytes``: what its token ``ids`` stand for; null for null ids."""
    table = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        token = table.value.__getitem__
        flat, edges = ids.flatten().to_numpy(), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        return pa.array((b"".join(map(token, flat[a:b].tolist())) for a, b in zip(edges, edges[1:])), pa.binary())

    return encoded.withColumn("bytes", F.when(F.col("ids").isNotNull(), joined(F.coalesce("ids", F.array().cast("array<int>")))))


def token_ranks(folder: str, name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    return read_ranks(os.path.join(folder, name))
