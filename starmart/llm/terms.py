"""Terms of a text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

from collections import Counter

#: Keeps the bytes of terms, lowers A-Z and turns everything else into spaces.
TERMS_ONLY = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Bytes of text that are split into terms at a time.
_PIECE_BYTES = 1 << 20


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text, which is split in pieces so that long ones stay small."""
    text = text.translate(TERMS_ONLY)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts
