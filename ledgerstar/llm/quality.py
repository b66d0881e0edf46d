"""Quality rules on whole texts: repetition counts and compression bands.

Text that compresses far better than prose of its length is repetitive; text that hardly
compresses is noise such as encoded data. The ratio compressed / plain bytes is taken over the
whole text and over fixed chunks, because a long text can hide a bad stretch in its average.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.frames import map_texts, read

CHUNK = 4096
# (texts of up to so many bytes, lowest and highest accepted ratio). Short texts carry the
# frame's overhead and little shared wording, so their band lies higher.
BANDS = ((256, 0.35, 1.10), (1024, 0.30, 0.80), (4096, 0.22, 0.72), (1 << 62, 0.15, 0.70))
# A text is refused when more than this share of its chunks lies outside the band. Prose has no
# such chunks, so a text of under 20 chunks is refused for one.
BAD_CHUNKS = 0.05
LEAST = 256  # a shorter rest is judged with the chunk before it: its ratio is mostly overhead

SCHEMA = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                    ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("ratio", pa.float64()),
                    ("bad_chunks", pa.int64())])

SPACES = b" \t\n\x0b\x0c\r"
LATER_BYTES = bytes(range(128, 192))  # all but the first byte of a character outside ASCII


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + width - max(at, covered)
            covered = at + width
    return total


def judge() -> Callable[[bytes], tuple]:
    compress = zstandard.ZstdCompressor(level=3).compress

    def outside(part: bytes) -> tuple[bool, float]:
        ratio = len(compress(part)) / len(part)
        low, high = next((low, high) for most, low, high in BANDS if len(part) <= most)
        return not low <= ratio <= high, ratio

    def one(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
        repeats = repeated_words(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        bad, ratio = outside(text) if text else (True, None)
        starts = range(0, max(1, len(text) - LEAST + 1), CHUNK)
        chunks = [text[i:None if i == starts[-1] else i + CHUNK] for i in starts]
        bad_chunks = sum(outside(c)[0] for c in chunks) if len(chunks) > 1 else int(bad)
        kept = not (failed or bad or bad_chunks > BAD_CHUNKS * len(chunks))
        return (len(words), len(text.translate(None, SPACES + LATER_BYTES)),
                len(text) - len(text.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)),
                repeats, failed, kept, ratio, bad_chunks)

    return one


def quality_rules(docs: DataFrame) -> DataFrame:
    """Repetition counts and the verdict ``kept`` for every whole text of ``docs`` (doc_id, text).

    One row per input row. A text fails outright with under 50 words or when more than half of
    its words lie in repeated three-word windows; otherwise the compression bands decide. A null
    or empty text has no words, a null ratio, and is not kept.
    """
    return map_texts(docs, judge, SCHEMA)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and compression figures of each document, and whether it is kept."""
    return quality_rules(read(spark, folder, "documents"))
