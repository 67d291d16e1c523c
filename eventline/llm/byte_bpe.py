"""Byte-level BPE encoding and decoding in linear time.

A byte string has exactly one BPE encoding, and a token sequence is that
encoding when every two neighbours are *compatible*: BPE joins nothing over the
border between them. So instead of replaying merges over a whole
piece, the encoder walks it from the left, takes the longest vocabulary entry
that is compatible with the token before it, and steps back where no entry
fits. A position that failed once is left for good, which keeps the walk linear.
The longest entry at a position comes from the trie of an Aho-Corasick automaton,
which works on text, so bytes are mapped to the Latin-1 characters of the same
value.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, types as T

from eventline.llm.tables import read_text_table, small_batches

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Text between two single spaces; the pattern always starts a new match at such a
# space, so these parts can be encoded, and remembered, one by one.
_SPACE_AFTER_SPACE = regex.compile(r"\s ")

_MEMO_ENTRIES = 250_000
_MEMO_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._by_id = pa.array([self.tokens.get(i) for i in range(max(self.tokens) + 1)], pa.binary())
        self._longest = max(map(len, ranks))
        self._split = regex.compile(SPLIT_PATTERN)
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._prefixes: dict[bytes, bytes] = {}
        self._borders: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}
        self._parts: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if _SPACE_AFTER_SPACE.search(text):
            return b"".join(map(self._encode_match, self._split.findall(text)))
        first, *rest = text.split(" ")
        known = self._parts.get
        return self._encode_part(first) + b"".join(
            [known(part) or self._remember(part) for part in rest]
        )

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list stands for (none for null), without an object
        for each id."""
        entries = self._by_id.take(ids.flatten())
        if entries.null_count:
            raise ValueError("the vocabulary lacks some of these ids")
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        sizes = np.cumsum(np.append(0, pc.binary_length(entries).to_numpy(zero_copy_only=False)))
        offsets = pa.py_buffer(sizes[ends].astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, entries.buffers()[2] or pa.py_buffer(b"")])

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self._encode_match, self._split.findall(part)))

    def _remember(self, part: str) -> bytes:
        """The ids of ``part`` with the space before it."""
        packed = self._encode_part(" " + part)
        if len(part) <= _MEMO_CHARS:
            if len(self._parts) >= _MEMO_ENTRIES:
                self._parts.clear()
            self._parts[part] = packed
        return packed

    def _encode_match(self, match: str) -> bytes:
        packed = self._pieces.get(match)
        if packed is None:
            packed = np.array(self.encode_piece(match.encode()), dtype="<u4").tobytes()
            if len(match) <= _MEMO_CHARS:
                if len(self._pieces) >= _MEMO_ENTRIES:
                    self._pieces.clear()
                self._pieces[match] = packed
        return packed

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text = piece.decode("latin-1")
        ids: list[int] = []
        starts, untried = [0], [self._longest_entry(text, 0)]
        failed = set()
        while starts[-1] < len(piece):
            start, entry = starts[-1], untried[-1]
            while entry and (
                start + len(entry) in failed
                or ids
                and not self._compatible(ids[-1], self.ranks[entry])
            ):
                entry = self._shorter_entry(entry)
            if entry:
                untried[-1] = self._shorter_entry(entry)
                ids.append(self.ranks[entry])
                starts.append(start + len(entry))
                untried.append(self._longest_entry(text, start + len(entry)))
            elif ids:
                failed.add(start)
                ids.pop(), starts.pop(), untried.pop()
            else:
                raise ValueError("the vocabulary lacks single bytes of this text")
        return ids

    def _longest_entry(self, text: str, start: int) -> bytes:
        """The longest entry that ``text`` holds at ``start``, or nothing."""
        ahead = text[start : start + self._longest]
        found = ahead[: self._automaton.longest_prefix(ahead)].encode("latin-1")
        return found if found in self.ranks else self._shorter_entry(found)

    def _shorter_entry(self, entry: bytes) -> bytes:
        """The longest entry that is a proper prefix of ``entry``, or nothing."""
        shorter = self._prefixes.get(entry)
        if shorter is None:
            sizes = range(len(entry) - 1, 0, -1)
            shorter = next((entry[:n] for n in sizes if entry[:n] in self.ranks), b"")
            self._prefixes[entry] = shorter
        return shorter

    def _compatible(self, left: int, right: int) -> bool:
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= _MEMO_ENTRIES:
                self._pairs.clear()
            known = self._pairs[left, right] = not self._merges_across(left, right)
        return known

    def _merges_across(self, left: int, right: int) -> bool:
        """Whether BPE would join something over the border of two tokens.

        Merges run in the order of their ranks. A part next to the border exists
        from its own rank until that of the token it becomes part of; two parts
        that exist at once are joined if that merge comes before the next one of
        either. Of equal merges the leftmost comes first.
        """
        for a, a_until in self._border_parts(left, 1):
            for b, b_until in self._border_parts(right, 0):
                merge = self.ranks.get(a + b)
                if merge is not None and merge < a_until and merge <= b_until:
                    if self.ranks[a] < b_until and self.ranks[b] < a_until:
                        return True
        return False

    def _border_parts(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that BPE goes through at one side of ``token`` (0 its start,
        1 its end), each with the rank of the merge that ends it."""
        parts = self._borders.get((token, side))
        if parts is None:
            part, until = self.tokens[token], float("inf")
            parts = [(part, until)]
            while len(part) > 1:
                part, until = self._halves(part)[side], self.ranks[part]
                parts.append((part, until))
            self._borders[token, side] = parts
        return parts

    def _halves(self, entry: bytes) -> list[bytes]:
        """The two parts whose merge makes ``entry``."""
        parts = [entry[i : i + 1] for i in range(len(entry))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = merges.index(min(merges))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


_coder: ByteBpe | None = None


def _coder_for(ranks: dict[bytes, int]) -> ByteBpe:
    """The coder of a vocabulary, kept by the Python worker so that its memos
    serve all tasks that run there."""
    global _coder
    if _coder is None or _coder.ranks != ranks:
        _coder = ByteBpe(ranks)
    return _coder


def _with_ids(coder: ByteBpe, batch: pa.RecordBatch, text: str) -> pa.RecordBatch:
    packed = [coder.encode(t or "") for t in batch.column(text).to_pylist()]
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
    return batch.remove_column(batch.schema.get_field_index(text)).append_column("ids", ids)


def _with_decoded(coder: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("decoded", coder.decode_lists(batch.column("ids")))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids`` (array of int), its whole
    encoding without special tokens; a null text has no ids.

    Every other column stays, except that an older ``ids`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop("ids") if text != "ids" else docs
    schema = T.StructType(
        [field for field in kept.schema if field.name != text]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()), False)]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder_for(shared.value)
        for whole in batches:
            for batch in small_batches(whole, text):
                yield _with_ids(coder, batch, text)

    return kept.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary), the bytes that ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder_for(shared.value)
        for whole in batches:
            for batch in small_batches(whole, "ids"):
                yield _with_decoded(coder, batch)

    return encoded.mapInArrow(decode, schema)


def _digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``doc_id`` and digests of a batch with ``ids`` and ``decoded``."""
    lists = batch.column("ids")
    ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    hashed = lambda data: hashlib.sha256(data).hexdigest()
    columns = {
        "doc_id": batch.column("doc_id"),
        "n_tokens": pa.array(np.diff(ends).astype(np.int64)),
        "ids_sha256": pa.array([hashed(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()),
        "decoded_sha256": pa.array(map(hashed, batch.column("decoded").to_pylist()), pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids (little-endian
    unsigned 32-bit) and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file; by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    shared = spark.sparkContext.broadcast(ranks)
    digests = T.StructType.fromDDL("n_tokens long, ids_sha256 string, decoded_sha256 string")

    # One pass, as each further one would hold a vocabulary and its batches as well.
    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder_for(shared.value)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                yield _digests(_with_decoded(coder, _with_ids(coder, batch, "text")))

    return docs.mapInArrow(there_and_back, T.StructType([docs.schema["doc_id"], *digests]))
