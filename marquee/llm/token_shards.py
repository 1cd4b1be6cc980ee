"""Token ids as raw binary shards, with an index for constant-time access by key.

Texts are encoded in ascending order of their key. A shard is two files: the ids
of its texts one after another as little-endian numbers of 16 bits, or 32 for larger vocabularies, and an index
(numpy's .npz) that leads from a key to the place of its ids. The index is a
minimal perfect hash: a few levels of bits give every key a slot of its own, with
no slot left over, and a stored fingerprint tells strangers from keys of the shard.

Every task attempt writes files of its own names, and the manifest, a Parquet
table that Spark commits once, names those that count. A lost or repeated task
therefore never leaves a shard half written or in twice. Files are reached
through pyarrow, so the folder may be on any shared file system that it knows.
"""

from __future__ import annotations

import io
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.words import bounded_slices, mix

#: The key that a null doc_id stands for.
NULL_KEY = -(2**63)
#: How a byte-level tokenizer cuts a text before it merges bytes; no merge
#: crosses a cut, so each part may be encoded on its own and remembered.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: English words, white space and what else lies between, a space in front included: one
#: or more whole parts, and quicker to find. A word ends at its punctuation, so that it is
#: encoded once whatever follows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCHES = re.compile(rf" ?[A-Za-z]+(?![A-Za-z\x80-\U0010FFFF])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Stretches and parts whose ids a process remembers before it starts afresh, and the
#: characters of the longest. Longer ones hardly recur.
REMEMBERED, LONGEST = 700_000, 40


def parts_of(stretch: str) -> list[str]:
    """Where a byte-level tokenizer cuts a stretch; letters alone are one part."""
    if stretch[1:].isalpha() and (stretch[0] == " " or stretch[0].isalpha()):
        return [stretch]
    return PARTS.findall(stretch)


class KeyIndex:
    """A minimal perfect hash of 64-bit keys with fingerprints (the levels of
    Limasset et al., SEA 2017)."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: np.ndarray) -> None:
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        self.ranks = [np.cumsum(level) - 1 for level in levels]
        self.before = np.concatenate([[0], np.cumsum([level.sum() for level in levels])]).astype(np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mix(~keys) >> np.uint64(32)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        """Index distinct keys; ``values[i]`` belongs to ``keys[i]``."""
        rest, levels = keys.view(np.uint64), []
        while len(rest):
            place = cls._place(rest, len(levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            levels.append(alone)
            rest = rest[~alone[place]]
        index = cls(levels, np.zeros(len(keys), dtype=np.uint32), np.zeros_like(values))
        slots = index._slots(keys.view(np.uint64))
        index.fingerprints[slots] = cls._fingerprint(keys.view(np.uint64))
        index.values[slots] = values
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, dtype=np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            place = self._place(keys[open_], level, len(bits))
            found = bits[place]
            slots[open_[found]] = self.before[level] + self.ranks[level][place[found]]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is in the index, and its value if so."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), dtype=bool), np.zeros((len(keys), *self.values.shape[1:]), dtype=self.values.dtype)
        keys = keys.view(np.uint64)
        slots = self._slots(keys)
        return (slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys)), self.values[slots]


class Encoder:
    """From texts to their ids as bytes, by a tokenizer's JSON.

    Special tokens' names in a text are ordinary text. A byte-level tokenizer's
    short parts are encoded once and remembered, also for the process's next task.
    """

    def __init__(self, tokenizer: str) -> None:
        self.made = Tokenizer.from_str(tokenizer)
        self.made.encode_special_tokens = True
        #: Two bytes hold every id of a vocabulary of up to 65,536.
        self.type = np.dtype("<u2" if self.made.get_vocab_size() <= 1 << 16 else "<u4")
        settings = json.loads(tokenizer)
        cut = settings.get("pre_tokenizer") or {}
        self.by_parts = (
            cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not settings.get("normalizer")
        )
        if self.by_parts:
            # Texts are cut here, so the tokenizer need not look for cuts again.
            self.made.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.made.encode_batch_fast(texts, add_special_tokens=False)]
        held = np.fromiter(chain.from_iterable(ids), dtype=self.type).tobytes()
        ends = [self.type.itemsize * end for end in accumulate(map(len, ids), initial=0)]
        return [held[start:end] for start, end in pairwise(ends)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_parts:
            return self._whole(texts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        stretches = [STRETCHES.findall(text) for text in texts]
        new = {s: parts_of(s) for s in set().union(*stretches).difference(known)}
        parts = list({part for parts in new.values() for part in parts if part not in known})
        known.update(zip(parts, self._whole(parts)))
        known.update((s, b"".join([known[p] for p in parts])) for s, parts in new.items() if len(parts) > 1)
        encoded = [b"".join(map(known.__getitem__, own)) for own in stretches]
        for part in {*parts, *new}:
            if len(part) > LONGEST:
                del known[part]
        return encoded


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per process, as reading a tokenizer takes a while. It runs in
    the task's own thread: Spark already keeps all cores busy, and threads of the
    tokenizer's would only get in each other's way."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    # Spark's names for S3 have another letter.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_token_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, shard_bytes: int = 32 << 20) -> DataFrame:
    """Encode every text of ``docs`` and write the ids to a new ``folder``.

    Reads ``doc_id`` (integer) and ``text``; ``tokenizer`` is a tokenizer's JSON.
    Each text's ids are followed by ``end_id``, so null and empty texts have one
    id. Order is by doc_id, nulls first, then by text, so rows that repeat a
    doc_id follow each other. ``shard_bytes`` is the text that goes to one shard.
    Returns the manifest: per shard its number, files, texts, ids and range of keys.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_KEY)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(tokenizer)
    files, path = _open(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        encode = encoder(shared.value)
        end = np.array([end_id], dtype=encode.type).tobytes()
        files, path = _open(folder)
        keys, lengths = [], []
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in bounded_slices(batches, "text"):
                keys.append(batch.column("key").to_numpy())
                for ids in encode(batch.column("text").to_pylist()):
                    lengths.append(out.write(ids + end) // encode.type.itemsize)
        if not lengths:
            files.delete_file(f"{path}/{name}.ids")
            return
        key = np.concatenate(keys)
        ends = np.cumsum(lengths)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        index = KeyIndex.build(key[first], np.column_stack([first, np.append(first[1:], len(key)), np.arange(len(first))]))
        held = io.BytesIO()
        np.savez(
            held, keys=key[first], ends=ends, fingerprints=index.fingerprints, values=index.values,
            sizes=[len(level) for level in index.levels], bits=np.packbits(np.concatenate(index.levels)), width=encode.type.itemsize,
        )
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(held.getbuffer())
        yield pa.RecordBatch.from_pylist(
            [{"shard": task.partitionId(), "file": name, "n_texts": len(key), "n_ids": int(ends[-1]), "first_key": int(key[0]), "last_key": int(key[-1])}]
        )

    shards = total // shard_bytes + 1
    ordered = texts.repartitionByRange(shards, "key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    ordered.mapInArrow(write, "shard bigint, file string, n_texts bigint, n_ids bigint, first_key bigint, last_key bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class Shard:
    """One shard's index, for access to its ids by key."""

    def __init__(self, folder: str, name: str) -> None:
        self.files, path = _open(folder)
        self.ids = f"{path}/{name}.ids"
        with self.files.open_input_file(f"{path}/{name}.index") as held:
            parts = np.load(io.BytesIO(held.read()))
            levels = np.split(np.unpackbits(parts["bits"])[: parts["sizes"].sum()].astype(bool), np.cumsum(parts["sizes"])[:-1])
            self.index = KeyIndex(levels, parts["fingerprints"], parts["values"])
            self.keys, self.ends, self.width = parts["keys"], parts["ends"], int(parts["width"])

    def places(self, keys: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each key, the first id and the end of each of its texts."""
        keys = np.asarray(keys, dtype=np.int64)
        found, texts = self.index.find(keys)
        # A stranger's fingerprint may equal a key's, so the whole key decides.
        if found.any():
            found &= self.keys[texts[:, 2]] == keys
        return [
            [(int(self.ends[i - 1]) if i else 0, int(self.ends[i])) for i in range(first, stop)] if there else []
            for there, (first, stop, _) in zip(found, texts.tolist())
        ]

    def ids_at(self, ids: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the opened file, as 32-bit numbers."""
        held = ids.read_at(self.width * (stop - start), self.width * start)
        return np.frombuffer(held, dtype=f"<u{self.width}").astype("<u4")

    def read(self, key: int | None) -> list[np.ndarray]:
        """The ids of every text with this key."""
        places = self.places(np.array([NULL_KEY if key is None else key]))[0]
        with self.files.open_input_file(self.ids) as ids:
            return [self.ids_at(ids, a, b) for a, b in places]


def find_tokens(spark: SparkSession, folder: str, key: int | None) -> list[np.ndarray]:
    """The ids of every text with this key, from whichever shards of ``folder`` hold it.

    Only the manifest, one row per shard, and the shards whose keys span this one are
    read; texts that share a key may lie in two or more. An unknown key has none.
    """
    at = NULL_KEY if key is None else key
    shards = spark.read.parquet(f"{folder}/manifest").where((F.col("first_key") <= at) & (F.col("last_key") >= at)).orderBy("shard")
    return [ids for row in shards.select("file").collect() for ids in Shard(folder, row["file"]).read(key)]


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of the shards in ``folder``, looked up by key: ``doc_id``,
    ``start`` (ids of all texts before it), ``n_tokens`` and ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers)."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per shard: their running total is small.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = manifest.select("file", F.coalesce(before, F.lit(0)).alias("base"), F.row_number().over(Window.orderBy("shard")).alias("number"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["file"])
            with shard.files.open_input_file(shard.ids) as ids:
                for keys in np.array_split(shard.keys, len(shard.keys) // 5000 + 1):
                    found = [
                        (None if key == NULL_KEY else key, row["base"] + a, b - a, zlib.crc32(shard.ids_at(ids, a, b)))
                        for key, texts in zip(keys.tolist(), shard.places(keys)) for a, b in texts
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = max(1, manifest.count())
    return shards.repartition(parts, "number").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
