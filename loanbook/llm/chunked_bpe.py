"""Byte-level BPE encoding that encodes passages shared by documents once, and decoding back to text."""

from __future__ import annotations

import re
from collections import OrderedDict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.packing import byte_bpe, ranks_file
from loanbook.llm.rows import hand_over_fewer_texts, packed, unpacked, whole_text
from loanbook.sources.tables import read_table

#: Chunks end where so many leading bits of a rolling hash over 16 bytes are zero, every 1,024 bytes on average.
_BITS = 10
#: A chunk end this close after another is passed over.
_NEAR = 128
#: From a character that is no white space to a blank. Texts are always split there, whatever stands around.
_SURE = re.compile(
    rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]|[\xe4-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})(?=[ \n])"
)
_RANDOM = np.random.default_rng(12).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where a text falls into chunks, by its content alone: equal passages are cut alike wherever they stand.

    ``data`` holds the text's UTF-8 bytes. No character is cut, and the last end is that of the text.
    """
    mixed = _RANDOM[data]
    for reach in (1, 2, 4, 8):
        mixed[reach:] += mixed[:-reach] << np.uint32(reach)
    ends = np.flatnonzero(mixed[15:] < 1 << (32 - _BITS)) + 16
    ends = ends[np.diff(ends, prepend=0) >= _NEAR]
    for _ in range(3):
        ends = ends[ends < len(data)]
        ends += data[ends] & 0xC0 == 0x80
    return np.append(ends[ends < len(data)], len(data))


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the ids of chunks, so that one seen before costs a lookup.

    The ids of a chunk hold between its first and last sure break, a place where every text is
    split. What lies around a join of chunks is encoded anew, from the last sure break
    before it to the first one after it, over as many chunks as that takes. So the ids are
    exactly those of the whole text. Kept chunks take up to ``room`` bytes of text; beyond
    that, those kept longest go.
    """

    ends = staticmethod(chunk_ends)

    def __init__(self, tokenizer: tiktoken.Encoding, room: int = 1 << 24) -> None:
        self.encode_text = tokenizer.encode_to_numpy
        self.known: OrderedDict[bytes, tuple[bytes, np.ndarray, bytes] | None] = OrderedDict()
        self.room, self.held, self.encoded = room, 0, 0

    def ids(self, text: bytes) -> np.ndarray:
        self.encoded += len(text)
        return self.encode_text(text.decode(), disallowed_special=())

    def chunk(self, text: bytes) -> tuple[bytes, np.ndarray, bytes] | None:
        """The text before the first sure break, the ids up to the last one, and the text after it; None without any."""
        if text in self.known:
            return self.known[text]
        first, found = _SURE.search(text), None
        if first:
            back = 64
            while not (last := [m.end() for m in _SURE.finditer(text, max(0, len(text) - back))]):
                back *= 4
            found = text[: first.end()], self.ids(text[first.end() : last[-1]]), text[last[-1] :]
        self.held += len(text)
        while self.held > self.room and self.known:
            self.held -= len(self.known.popitem(last=False)[0])
        self.known[text] = found
        return found

    def encode(self, text: bytes) -> np.ndarray:
        """The token ids of a whole text."""
        parts, open_, start = [], [], 0
        for end in self.ends(np.frombuffer(text, np.uint8)).tolist():
            found = self.chunk(text[start:end])
            if found:
                parts += [self.ids(b"".join([*open_, found[0]])), found[1]]
                open_ = [found[2]]
            else:
                open_.append(text[start:end])
            start = end
        return np.concatenate([*parts, self.ids(b"".join(open_))]).astype(np.int32)


@cache
def _encoder(path: str) -> ChunkEncoder:
    """The encoder of a task's process; tasks that run there later find its chunks."""
    return ChunkEncoder(byte_bpe(path))


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``token_ids``, those of the whole ``text`` by byte-level BPE. ``ranks`` names the tokenizer's file.

    Passages that the documents of a process share are encoded once there; nothing is
    shuffled, as moving all ids between tasks costs more than a second encoding. No string
    in a text counts as a special token. Null and empty texts have no ids; repeated rows
    stay. A column of that name is replaced.
    """
    path = ranks or ranks_file()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(path)
        ids = [encoder.encode(text.as_buffer().to_pybytes()) for text in texts.cast(pa.large_binary())]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    rows = docs.select(packed(docs).alias("row"), encode(whole_text()).alias("ids"))
    return rows.select(*unpacked(docs, "row", token_ids="ids"))


def _joined(lists: pa.ListArray, words: pa.Array, gap: str | bytes) -> pa.Array:
    """For each list of numbers, the ``words`` that they number, joined by ``gap``."""
    parts = [pa.array([], words.type)]
    for part in (lists.slice(at, 256) for at in range(0, len(lists), 256)):
        ends = np.append(0, np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False)))
        parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.take(part.flatten())), gap))
    return pa.concat_arrays(parts)


@cache
def _vocabulary(path: str) -> tuple[pa.Array, pa.Array]:
    """The bytes of each token, and its id in decimal."""
    tokenizer = byte_bpe(path)
    ids = range(tokenizer.n_vocab)
    return pa.array(map(tokenizer.decode_single_token_bytes, ids), pa.binary()), pa.array(map(str, ids), pa.string())


def decode_ids(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for.

    Bytes that form no character become replacement characters. A null list stands for the
    empty text, and one that holds a null for null; an id that the tokenizer lacks is an
    error. A column of that name is replaced.
    """
    path = ranks or ranks_file()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        texts = _joined(lists, _vocabulary(path)[0], b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text and text.decode(errors="replace") for text in texts.to_pylist()], pa.string())

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array().cast("array<int>"))
    rows = docs.select(packed(docs).alias("row"), decode(ids).alias("text"))
    return rows.select(*unpacked(docs, "row", decoded="text"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the text they decode to."""
    path = ranks_file()
    hand_over_fewer_texts(spark)
    in_decimal = F.arrow_udf(lambda lists: _joined(lists, _vocabulary(path)[1], ","), "string")
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return decode_ids(encoded.drop("text"), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(in_decimal("token_ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
