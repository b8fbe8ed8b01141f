"""Vectorized detection of byte-level BPE pre-token boundaries for a batch of texts.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``. Whether it splits before a character depends only on a few
neighbouring characters, so no regex matching is needed.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _DIGIT: "0", _OTHER: "!"}
_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


def find_pretoken_starts(
    code_points: np.ndarray, is_text_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts, with one entry per character plus one for the end.

    ``is_text_boundary`` has the same shape as the result and marks where each text starts or ends.
    """
    char_classes = _lookup_char_classes(code_points)
    is_whitespace = char_classes == _BLANK
    is_start = is_text_boundary.copy()
    # A run of one character class forms a pre-token, including a single leading space.
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # To allow for that, a whitespace run followed by text always splits before its last character.
    is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _lookup_char_classes(code_points: np.ndarray) -> np.ndarray:
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    for code_point in np.unique(code_points[char_classes == _UNKNOWN]).tolist():
        _char_class_cache[code_point] = _classify_char(chr(code_point))
    return _char_class_cache.take(code_points)


def _classify_char(char: str) -> int:
    """Classify a character with ``tokenizers``, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
        if len(split(sample + char)) == 1
    )
    return next(matches, _BLANK)
