"""Byte-level BPE encoding and decoding with a tokenizer file's own vocabulary.

A text is split into words, and each distinct word is merged once. A short word is
one row of two contiguous arrays: the parts between its boundaries and the merge
rank of every adjacent pair. The smallest rank is found by scanning the row, its
boundary is deleted, and the ranks beside it are refreshed, until no pair can be
merged. Words of the same length class advance together as one matrix. Words above
``SHORT`` bytes use a heap of ranks instead, so that a megabyte without spaces costs
n log n.

A null text is encoded as the empty text. Special tokens written in a text become
their own ids, as the tokenizer file asks.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tablescope.llm.frames import column, text_of
from tablescope.sources.tables import read_table

SHORT = 64
CHUNK_CHARS = 1 << 20
CACHED_WORDS = 800_000
NO_RANK = np.iinfo(np.int32).max

# How byte-level tokenizers split a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The same split for texts of plain Latin characters, where the faster standard module agrees.
LATIN_WORDS = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-⁞]")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The merge ranks and token bytes of one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.byte_ids = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs] or [0], np.int32)
        keys = (left << 32) | right
        self.rank_of = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_of]
        self.ranks = dict(zip(keys.tolist(), range(len(keys))))
        self.byte_ranks = self.pair_ranks(*np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij"))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in vocab.items():
            tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.int64) << 32) | (right.astype(np.int64) & 0xFFFFFFFF)
        if not len(self.keys):
            return np.full(key.shape, NO_RANK, np.int32)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NO_RANK).astype(np.int32)

    def merge_short(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of words of at most ``SHORT`` bytes."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        sizes = np.array([len(w) for w in words])
        classes = np.searchsorted([4, 8, 12, 16, 24, 32], sizes)
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            width = int(sizes[rows].max())
            raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
            count = sizes[rows].copy()
            cols = np.arange(width)
            parts = np.full((len(rows), width + 1), -1, np.int32)
            parts[:, :width] = np.where(cols < count[:, None], self.byte_ids[raw], -1)
            ranks = np.full((len(rows), width + 1), NO_RANK, np.int32)
            ranks[:, : width - 1] = np.where(cols[1:] < count[:, None], self.byte_ranks[raw[:, :-1], raw[:, 1:]], NO_RANK)
            cols = np.arange(width)
            while len(rows):
                at = ranks.argmin(axis=1)
                each = np.arange(len(rows))
                best = ranks[each, at]
                done = best == NO_RANK
                if done.any():
                    for i in np.flatnonzero(done):
                        out[rows[i]] = parts[i, : count[i]].copy()
                    go = ~done
                    rows, parts, ranks, count, at, best = rows[go], parts[go], ranks[go], count[go], at[go], best[go]
                    each = np.arange(len(rows))
                    if not len(rows):
                        break
                after = cols > at[:, None]
                parts[:, :width] = np.where(after, parts[:, 1:], parts[:, :width])
                ranks[:, :width] = np.where(after, ranks[:, 1:], ranks[:, :width])
                parts[each, at] = self.merged[best]
                count -= 1
                right = parts[each, at + 1]
                ranks[each, at] = np.where(right >= 0, self.pair_ranks(parts[each, at], right), NO_RANK)
                left = np.maximum(at - 1, 0)
                ranks[each, left] = np.where(at > 0, self.pair_ranks(parts[each, left], parts[each, at]), ranks[each, left])
        return out

    def merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one long word: linked parts and a heap of (rank, place)."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, get = len(ids), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := get((ids[i] << 32) | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or get((ids[i] << 32) | ids[j]) != r:
                continue
            ids[i], ids[j] = int(self.merged[r]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (x := get((ids[i] << 32) | ids[k])) is not None:
                    heapq.heappush(heap, (x, i))
            h = before[i]
            if h >= 0 and (x := get((ids[h] << 32) | ids[i])) is not None:
                heapq.heappush(heap, (x, h))
        return np.array([i for i in ids if i >= 0], np.int32)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every run, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


class Encoder:
    """Encodes texts, keeping the ids of words already met (a bounded number)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.sizes, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int32)
        for token, i in self.vocabulary.special.items():
            self.numbers["\0special" + token]
            self.sizes, self.flat = np.append(self.sizes, 1), np.append(self.flat, np.int32(i))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def words(self, text: str) -> list[str]:
        find = WORDS if NOT_LATIN.search(text) else LATIN_WORDS
        v = self.vocabulary
        if not any(s in text for s in v.special):
            return find.findall(text)
        out: list[str] = []
        for piece in v.special_split.split(text):
            out += ["\0special" + piece] if piece in v.special else find.findall(piece)
        return out

    def _learn(self, known: int) -> None:
        words = [w.encode() for w in islice(self.numbers, known, None)]
        ids: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= SHORT]
        for i, x in zip(short, self.vocabulary.merge_short([words[i] for i in short])):
            ids[i] = x
        for i, w in enumerate(words):
            if len(w) > SHORT:
                ids[i] = self.vocabulary.merge_long(w)
        self.sizes = np.concatenate([self.sizes, [len(x) for x in ids]]).astype(np.int64)
        self.flat = np.concatenate([self.flat, *ids])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        known = len(self.numbers)
        codes: list[int] = []
        ends = []
        for text in texts:
            codes += map(self.numbers.__getitem__, self.words(text))
            ends.append(len(codes))
        if len(self.numbers) > known:
            self._learn(known)
        code = np.array(codes, np.int64)
        sizes = self.sizes[code]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[spread(self.starts[code], sizes)], np.diff(total[np.concatenate([[0], ends]).astype(np.int64)])


def runs_of_texts(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together, one at least."""
    run: list[str] = []
    size = 0
    for t in texts:
        if run and size + len(t) > limit:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield run


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


_loaded: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder a Python worker, so that words met in one task serve the next."""
    if shared.id not in _loaded:
        _loaded.clear()
        _loaded[shared.id] = Encoder(Vocabulary(shared.value))
    return _loaded[shared.id]


class _Shared:
    def __init__(self, broadcast):
        self.broadcast, self.id = broadcast, hash(broadcast.value)

    @property
    def value(self) -> str:
        return self.broadcast.value


def _with_column(df: DataFrame, name: str, kind) -> StructType:
    return StructType([*[f for f in df.schema if f.name != name], StructField(name, kind)])


def encode_texts(df: DataFrame, content: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of its text column as an int array; a column of that
    name is replaced."""
    shared = _Shared(df.sparkSession.sparkContext.broadcast(content))
    schema = _with_column(df, ids, ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            first = 0
            texts = column(batch, text).to_pylist()
            for part in runs_of_texts([t or "" for t in texts]):
                flat, sizes = encoder.encode(part)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                rows = batch.slice(first, len(part))
                keep = [rows.column(i) for i, f in enumerate(rows.schema) if f.name != ids]
                yield pa.RecordBatch.from_arrays([*keep, pa.ListArray.from_arrays(offsets, pa.array(flat))], names=schema.names)
                first += len(part)

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, content: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of its id arrays. Bytes that are no UTF-8 become U+FFFD;
    null arrays give the empty text."""
    shared = _Shared(df.sparkSession.sparkContext.broadcast(content))
    schema = _with_column(df, text, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _encoder(shared).vocabulary
        for batch in batches:
            size = max(1, min(batch.num_rows, 500))
            for first in range(0, batch.num_rows, size):
                rows = batch.slice(first, size)
                lists = column(rows, ids)
                counts = np.array(lists.value_lengths().fill_null(0), np.int64)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                sizes = v.token_starts[flat + 1] - v.token_starts[flat]
                data = v.token_bytes[spread(v.token_starts[flat], sizes)]
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
                found = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())])
                try:
                    found = found.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    found = pa.array([x.decode("utf-8", "replace") for x in found.to_pylist()], pa.string())
                keep = [rows.column(i) for i, f in enumerate(rows.schema) if f.name != text]
                yield pa.RecordBatch.from_arrays([*keep, found], names=schema.names)

    return df.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number and digest of its token ids and the digest of the
    text decoded from them."""
    content = tokenizer_file()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text_of().alias("text"))
    encoded = encode_texts(docs, content).select("doc_id", "ids")
    decoded = decode_ids(encoded, content)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
