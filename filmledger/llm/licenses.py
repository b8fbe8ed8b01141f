"""Rule-based detection of licences and rights notices.

A keyword pre-filter (one hash lookup per word) selects the candidate rules for each text, so most
texts skip regular expression matching entirely.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmledger.llm.batches import map_texts
from filmledger.llm.words import Words

PHRASE, DENIAL = "phrase", "denial"
PRIORITIES = {
    DENIAL: 1.0,
    "tag": 0.99,
    "link": 0.95,
    "notice": 0.9,
    "version": 0.8,
    "name": 0.7,
    PHRASE: 0.5,
    "mention": 0.3,
}
"""The priority of each rule kind, reflecting how reliably a match identifies the licence."""

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DETECTION_TYPE = pa.struct(
    [
        ("first_word", pa.int64()),
        ("words", pa.int64()),
        ("label", pa.string()),
        ("kind", pa.string()),
        ("priority", pa.float64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("detections", pa.list_(_DETECTION_TYPE))]
)


class Rule(NamedTuple):
    """A licence detection rule. See ``license_rules.txt`` for the field definitions."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A rule match, located by its span of words in the text."""

    first_word: int
    words: int
    label: str
    kind: str
    priority: float


def parse_rules(text: str) -> tuple[Rule, ...]:
    """Parse rules in the format of ``license_rules.txt``."""
    lines = (
        line for line in text.splitlines() if line.strip() and not line.startswith("#")
    )
    return tuple(
        Rule(label, kind, tuple(keywords.split(",")), pattern)
        for label, kind, keywords, pattern in (line.split(maxsplit=3) for line in lines)
    )


def load_default_rules() -> tuple[Rule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_column: str = "text"
) -> DataFrame:
    """Add each row's word count as ``n_words`` and its ``detections``, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Null
    and empty texts have no words and no detections. Rows are scanned independently, so duplicate
    rows get the same result.
    """
    rules = load_default_rules() if rules is None else tuple(rules)
    if unknown_kinds := {rule.kind for rule in rules} - PRIORITIES.keys():
        raise ValueError(f"unknown kinds of rule: {', '.join(sorted(unknown_kinds))}")
    result = map_texts(
        docs.sparkSession,
        lambda texts: _get_scanner(rules)(texts),
        _SCAN_RESULT_TYPE,
        text_column,
    )
    return docs.withColumns({name: result[name] for name in _SCAN_RESULT_TYPE.names})


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop detections that overlap a retained one of higher priority or lie within one of equal
    priority.

    Ties keep the first detection. Phrases are always retained, and denials are never returned.
    """
    num_words = max(
        (detection.first_word + detection.words for detection in detections), default=0
    )
    max_priority = np.zeros(num_words)
    max_end = np.zeros(num_words, np.int64)
    retained = [detection for detection in detections if detection.kind == PHRASE]
    candidates = (detection for detection in detections if detection.kind != PHRASE)
    for detection in sorted(candidates, key=lambda d: (-d.priority, -d.words)):
        span = slice(detection.first_word, detection.first_word + detection.words)
        if (
            max_priority[span].max() <= detection.priority
            and max_end[span.start] < span.stop
        ):
            max_priority[span] = detection.priority
            max_end[span] = np.maximum(max_end[span], span.stop)
            retained.append(detection)
    return sorted(detection for detection in retained if detection.kind != DENIAL)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rules_by_keyword: dict[bytes, list[int]] = {}
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword.setdefault(f"{keyword} ".encode(), []).append(rule_idx)
        self._keywords = pa.array(list(rules_by_keyword), pa.large_binary())
        self._gated = list(rules_by_keyword.values())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, _SEPARATORS)
        detections: list[list[Detection]] = [[]] * len(texts)
        for text_idx, rule_indices in self._rules_to_try(words).items():
            starts = words.starts[
                words.offsets[text_idx] : words.offsets[text_idx + 1] + 1
            ]
            content = b" " + words.spaced[starts[0] : starts[-1]].tobytes()
            matches = self._matches(content, starts - starts[0], sorted(rule_indices))
            detections[text_idx] = resolve_overlaps(list(matches))
        return pa.array(list(zip(words.counts.tolist(), detections)), _SCAN_RESULT_TYPE)

    def _rules_to_try(self, words: Words) -> dict[int, set[int]]:
        keyword_indices = (
            pc.index_in(words.array(), self._keywords).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(keyword_indices >= 0)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        rules_by_text: dict[int, set[int]] = {}
        for text_idx, keyword_idx in set(
            zip(text_indices.tolist(), keyword_indices[positions].tolist())
        ):
            rules_by_text.setdefault(text_idx, set()).update(self._gated[keyword_idx])
        return rules_by_text

    def _matches(
        self, content: bytes, word_starts: np.ndarray, rule_indices: Iterable[int]
    ) -> Iterator[Detection]:
        for rule_idx in rule_indices:
            label, kind, *_ = self._rules[rule_idx]
            for match in self._patterns[rule_idx].finditer(content):
                start, end = word_starts.searchsorted(match.span()).tolist()
                yield Detection(start, end - start, label, kind, PRIORITIES[kind])


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)
