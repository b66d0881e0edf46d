"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the model goes on past a word into the next word's marker, so a text can be cut
before every run of markers and its chunks segmented one by one with the same result. Most
chunks are words seen before: each task segments a distinct chunk once, keeps its ids in a table,
and puts a text's ids together by looking its chunks up in order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.frames import map_texts, read

MARKER = "▁"
# A task starts its table anew at this many chunks or bytes, which bounds its memory: a text without
# spaces is a single chunk.
TABLE_SIZE = 400_000
TABLE_BYTES = 64 << 20

SCHEMA = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                    ("decoded_sha256", pa.string())])
CODES = pa.schema([("ids", pa.string()), ("decoded", pa.string())])


class ChunkTable(dict):
    """Chunk -> (its ids in decimal, joined by commas; its decoded text in UTF-8)."""

    def __init__(self, model: bytes):
        super().__init__()
        self.held = 0
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = [p for p in map(self.model.id_to_piece, range(self.model.get_piece_size()))
                    if MARKER in p.lstrip(MARKER)]
        if crossing:
            raise ValueError(f"pieces of this model cross words: {crossing[:3]}")
        # The library puts a marker before every text, and drops it again on decoding. A chunk
        # is encoded behind a line break, which is never joined with what follows it.
        self.lead = self.model.encode("\n")
        self.lead_text = len(self.model.decode(self.lead))

        # Byte and unknown pieces are left to the library's decoder; others stand for themselves.
        self.plain = 1 + max(i for i in range(self.model.get_piece_size())
                             if self.model.is_byte(i) or self.model.is_unknown(i) or self.model.is_control(i))

    def __missing__(self, chunk: str) -> tuple[str, bytes]:
        ids = self.model.encode("\n" + chunk)
        own = ids[len(self.lead):]
        if ids[:len(self.lead)] != self.lead:
            raise ValueError("this model joins line breaks with other characters")
        if min(own) >= self.plain:
            text = chunk.replace(MARKER, " ")
        else:
            text = self.model.decode(ids)[self.lead_text:]
        if len(self) >= TABLE_SIZE or self.held >= TABLE_BYTES:
            self.clear()
            self.held = 0
        self[chunk] = entry = ",".join(map(str, own)), text.encode()
        self.held += 4 * len(chunk) + len(entry[0]) + len(entry[1])
        return entry


def encoder(model: bytes) -> Callable[[bytes], tuple[str, bytes]]:
    """Text in UTF-8 -> its ids in decimal, joined by commas, and the text decoded from them."""
    table = ChunkTable(model)
    cut = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")

    def encode(text: bytes) -> tuple[str, bytes]:
        marked = table.model.normalize(text.decode("utf-8", "replace"))
        if not marked:
            return "", b""
        found = [table[chunk] for chunk in cut.findall(marked)]
        # The marker before the text is not part of the decoded text.
        return ",".join([ids for ids, _ in found]), b"".join([part for _, part in found])[1:]

    return encode


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """The ids of every whole text of ``docs`` (doc_id, text), joined by commas, and the text
    decoded from them. One row per input row; a null or empty text has no ids and decodes to ''.
    """
    def make():
        encode = encoder(model)
        return lambda text: (lambda ids, decoded: (ids, decoded.decode()))(*encode(text))
    return map_texts(docs, make, CODES)


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """As ``encode_texts``, with the number of ids and SHA-256 digests instead of ids and text."""
    def make():
        encode = encoder(model)

        def digest(text: bytes) -> tuple:
            ids, decoded = encode(text)
            return (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                    hashlib.sha256(decoded).hexdigest())
        return digest
    return map_texts(docs, make, SCHEMA)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of the tokenizer folder, by default the one in TOKENIZER_DIR. The bytes go to
    the executors with the job, which need not see the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return encoding_digests(read(spark, folder, "documents"), read_model())
