"""Detect secrets in text using known patterns and Shannon entropy.

Keys with no known pattern are detected by their entropy. Each long run of key-like characters is scanned with a
sliding window per character class, since 3 bits per character is high entropy for hexadecimal digits but normal
for letters. An allow-list then filters out harmless high-entropy values.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wardtally.llm.corpus import select_texts
from wardtally.llm.tasks import Batches, map_slices


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its capture group has at least `shortest` characters."""

    kind: str
    pattern: str
    shortest: int


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy thresholds for flagging `window` consecutive characters from it.

    A random key one window long often repeats characters by chance, so it only needs `least_bits` per character.
    A key at least twice that long has many sliding windows, and must reach `most_bits` in one of them.
    """

    kind: str
    alphabet: str
    least_bits: float
    most_bits: float
    window: int = 20

    def bits_for(self, length: int) -> float:
        """Return the entropy threshold for a run of this length. About 98% of random keys reach it."""
        return self.least_bits + (self.most_bits - self.least_bits) * min(
            length / self.window - 1, 1
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 16),
    SecretPattern("hex", r"([0-9a-f]{32,})", 32),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 2.9, 3.0),
    CharacterClass("entropy_base32", "A-Z0-9", 3.35, 3.6),
    CharacterClass("entropy_base36", "a-z0-9", 3.4, 3.65),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_=-", 3.65, 3.9),
)
ALLOW_LIST = (
    # UUIDs and plain numbers
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+/_=-]+",
    # Words, camel-case identifiers, and paths or slugs made of words and numbers
    r"[A-Z]+|[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]?[a-z]{2,}(?:[0-9]{0,4}[A-Z][a-z]+)*[0-9]{0,4}",
    r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_=-]+|\Z))+",
    # Placeholders and alphabets
    r"(?i).*(?:example|placeholder|abcdefgh|01234567).*",
)

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Each side of an equals sign is evaluated separately. Trailing equals signs are treated as padding.
_VALUE = re.compile(r"[^=]+(?:=+\Z)?")
# Prefixes that only label the value that follows, such as `example_live_` or `hooks/`.
_LABELS = re.compile(r"(?:(?:[A-Z]?[a-z]{3,}|[A-Z]{3,})[_/-]+(?=.{20}))*")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str | None = None
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` (`kind`, `start`, `end`), plus redacted `text` if `mask` is set.

    Spans are zero-based, end-exclusive code point offsets. They are sorted by start, then by kind in the order of
    `SECRET_PATTERNS` and `CHARACTER_CLASSES`; spans of different kinds may overlap. A value that fully matches an
    `allow_list` pattern is exempt from the entropy check, regardless of any label before it. Matches of known
    patterns are always reported.

    Null or empty texts have no spans, and long texts are scanned in full. IDs pass through unchanged, duplicate
    rows are preserved, other columns are ignored, and empty input produces an empty result.
    """
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].to_pylist()
            findings = [
                sorted(
                    [
                        *_find_pattern_spans(text),
                        *_find_high_entropy_spans(text, allow_patterns),
                    ],
                    key=lambda span: span.start,
                )
                for text in texts
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(findings, _SPANS_TYPE),
            }
            if mask is not None:
                columns["text"] = [
                    _mask_spans(text, spans, mask)
                    for text, spans in zip(texts, findings)
                ]
            yield pa.record_batch(columns)

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_slices(
        select_texts(docs),
        scan_batches,
        schema if mask is None else f"{schema}, text string",
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits, of each sliding window over a string, in O(1) per step.

    The entropy is `log2(window_size) - sum(n * log2(n)) / window_size` over the character counts, and each step
    updates only two of those counts.
    """
    n_log_n = [n * math.log2(max(n, 1)) for n in range(window_size + 1)]
    counts, total = Counter(), 0.0

    def update_count(char: str, delta: int) -> float:
        counts[char] += delta
        return n_log_n[counts[char]] - n_log_n[counts[char] - delta]

    for i, char in enumerate(text):
        if i >= window_size:
            total += update_count(text[i - window_size], -1)
        total += update_count(char, 1)
        if i >= window_size - 1:
            yield math.log2(window_size) - total / window_size


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for secret_pattern in SECRET_PATTERNS:
        for match in re.finditer(secret_pattern.pattern, text):
            if len(match[1]) >= secret_pattern.shortest:
                yield Span(secret_pattern.kind, *match.span())


def _find_high_entropy_spans(
    text: str, allow_patterns: list[re.Pattern]
) -> Iterator[Span]:
    """Yield the full span of each run with a high-entropy window, labelled with the narrowest class that flags it."""

    def is_allowed(value: str) -> bool:
        return any(
            pattern.fullmatch(value[_LABELS.match(value).end() :])
            for pattern in allow_patterns
        )

    for candidate in _CANDIDATE.finditer(text):
        for value in _VALUE.finditer(text, *candidate.span()):
            if is_allowed(value[0]):
                continue
            kind_by_span = {}
            for char_class in CHARACTER_CLASSES:
                for run in re.compile(
                    f"[{char_class.alphabet}]{{{char_class.window},}}"
                ).finditer(text, *value.span()):
                    max_entropy = max(window_entropies(run[0], char_class.window))
                    if max_entropy >= char_class.bits_for(
                        len(run[0])
                    ) and not is_allowed(run[0]):
                        kind_by_span.setdefault(run.span(), char_class.kind)
            yield from (Span(kind, *span) for span, kind in kind_by_span.items())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
