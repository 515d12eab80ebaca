"""Vectorized detection of guaranteed pre-token boundaries for a byte-level BPE tokenizer.

The tokenizer first splits text into pre-tokens (runs of letters, digits, symbols or whitespace)
and then encodes each independently. Splitting at any subset of these boundaries produces the same
tokens, so ambiguous boundaries are left to the tokenizer.
"""

import re
import unicodedata
from collections.abc import Iterable

import numpy as np

from firmfold.llm.words import WHITE_SPACE, translate

_DOUBTFUL, _SPACE, _APOSTROPHE, _SIGN, _LETTER, _NUMBER = range(6)

# Character class by major Unicode category. Other separators and control characters are ambiguous.
_CLASSES = {"L": _LETTER, "M": _SIGN, "N": _NUMBER, "P": _SIGN, "S": _SIGN}


class PreTokenizer:
    """Splits texts at pre-token boundaries, but never inside one of the `special_tokens`."""

    def __init__(self, special_tokens: Iterable[str]):
        self._special = [
            re.compile(re.escape(token.encode())) for token in special_tokens
        ]
        self._classes = np.array(
            [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
            np.uint8,
        )
        self._ascii_classes = self._classes[:128].tobytes() + bytes([_DOUBTFUL]) * 128
        self._splits = bytes(_splits(*divmod(pair, 16)) for pair in range(256))

    def cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the split points in a buffer of concatenated UTF-8 texts."""
        classes = translate(data, self._ascii_classes).copy()
        for num_bytes, min_lead, max_lead in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF)):
            lead_offsets = np.flatnonzero((data >= min_lead) & (data <= max_lead))
            code_points = data[lead_offsets].astype(np.int64) - min_lead
            for i in range(1, num_bytes):
                code_points = code_points << 6 | data[lead_offsets + i] & 0x3F
            classes[lead_offsets + np.arange(num_bytes)[:, None]] = self._classes[
                code_points
            ]

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = translate(
            classes[:-1] * 16 + classes[1:], self._splits
        ).view(bool)
        for pattern in self._special:
            for match in pattern.finditer(data):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def _classify_character(char: str) -> int:
    if char in WHITE_SPACE.decode():
        return _SPACE
    if char == "'":
        return _APOSTROPHE
    # The tokenizer may use another Unicode version, so only trust categories unchanged since 3.2.
    old_category = unicodedata.ucd_3_2_0.category(char)
    category = unicodedata.category(char)
    return (
        _CLASSES.get(category[0], _DOUBTFUL) if old_category == category else _DOUBTFUL
    )


def _splits(prev_class: int, next_class: int) -> bool:
    """Return whether there is always a pre-token boundary between these character classes."""
    if _DOUBTFUL in (prev_class, next_class) or prev_class in (_SPACE, next_class):
        return False
    # An apostrophe is punctuation, but can also start a contraction suffix such as 's.
    if prev_class == _APOSTROPHE:
        return next_class in (_SPACE, _NUMBER)
    return (prev_class, next_class) != (_SIGN, _APOSTROPHE)
