"""The table of distinct chunks stays small whatever the texts are."""

from __future__ import annotations

import sentencepiece

from ledgerstar.llm import pieces


def test_texts_without_spaces_do_not_fill_the_table(monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_BYTES", 100_000)
    model = pieces.read_model()
    library, table = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.ChunkTable(model)
    for i in range(60):
        chunk = pieces.MARKER + chr(0x4E00 + i) * 1000
        ids, text = table[chunk]
        assert ids == ",".join(map(str, library.encode(chunk[1:])))
        assert text.decode() == " " + chunk[1:]
        assert sum(4 * len(c) + len(a) + len(b) for c, (a, b) in table.items()) < 120_000
