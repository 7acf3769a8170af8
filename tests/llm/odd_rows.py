"""Invented document rows that cover the awkward cases, shared by the operator tests."""

from __future__ import annotations

#: Columns beside the expected ones, named like columns that operators use inside.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "words array<string>, text_hash string, row int, key string, fingerprint string, shard string"
)


def document_rows(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [
        (doc_id, text, "en", "web", None if text is None else len(text), ["x"], "h", 1, "k", "f", "s")
        for doc_id, text in texts
    ]


#: Missing, empty and blank texts, a missing id, a repeated row, a repeated id, a very long
#: text, long runs of one letter, and characters outside ASCII.
ODD_TEXTS: list[tuple[int | None, str | None]] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b "),
    (None, "a text without an id\nShared line"),
    (4, "the same row twice\n shared LINE \nend"),
    (4, "the same row twice\n shared LINE \nend"),
    (5, "one id, first text"),
    (5, "one id, second text\nshared line"),
    (6, "many words again and again " * 4000),
    (7, "x" * 50_000),
    (8, "Ärger im Straßenverkehr und ÉTÉ — naïve Ω 你好 🙂 don't\r\n\r\n  42"),
    (9, "The quick brown fox jumps over the lazy dog"),
]
