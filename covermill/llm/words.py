"""Word segmentation for deduplication, including scripts that don't separate words with spaces."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Code point ranges of scripts in which each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "kana": (0x3040, 0x30FF),
    "Han": (0x3400, 0x9FFF),
    "Han, compatibility forms": (0xF900, 0xFAFF),
    "Han, rare forms": (0x20000, 0x3FFFF),
}
_UNSPACED_CHAR_CLASS = (
    "["
    + "".join(
        f"{chr(first)}-{chr(last)}" for first, last in _UNSPACED_SCRIPT_RANGES.values()
    )
    + "]"
)
_UNSPACED_CHAR_PATTERN = re.compile(_UNSPACED_CHAR_CLASS)
# The lowest UTF-8 lead byte of any character in these ranges.
_MIN_LEAD_BYTE = 0xE0


def has_unspaced_script(text: str) -> bool:
    """Return whether the text contains characters from a script written without spaces."""
    return not text.isascii() and _UNSPACED_CHAR_PATTERN.search(text) is not None


def spaced(text: str) -> str:
    """Insert spaces around each character from an unspaced script."""
    return _UNSPACED_CHAR_PATTERN.sub(r" \g<0> ", text)


def segment_unspaced_texts(texts: pa.Array) -> pa.Array:
    """Apply the same segmentation as `spaced` to an Arrow string array."""
    if (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8).max(initial=0)
        < _MIN_LEAD_BYTE
    ):
        return texts
    return pc.replace_substring_regex(texts, _UNSPACED_CHAR_CLASS, r" \0 ")
