"""Detect and redact credentials in text.

Known secret formats are matched by regex. Other key-like strings are flagged by sliding-window
Shannon entropy, with a threshold per character class, unless they match the allow-list. Texts are
scanned within their input partitions, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulsight.llm.texts import text_udf, valid_text

ENTROPY = "entropy"

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Finding(NamedTuple):
    """A secret's kind and span, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex for a known secret format.

    The full match is reported if its last group has at least ``min_value`` characters.
    """

    kind: str
    pattern: str
    min_value: int = 0


class CharacterClass(NamedTuple):
    """A key alphabet with its window size and entropy threshold, in bits per character."""

    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        """The regex for candidates: runs of at least ``window`` characters from the alphabet."""
        return f"[{self.alphabet}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_value=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Hexadecimal, upper-case alphanumeric and Base64. Each threshold is about two standard
# deviations below the entropy of a random window, and above that of ordinary words.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", window=20, min_entropy=3.0),
    CharacterClass("0-9A-Z", window=20, min_entropy=3.5),
    CharacterClass("0-9A-Za-z+/_-", window=24, min_entropy=4.0),
)

# Candidates that match any of these patterns are ignored, regardless of entropy.
ALLOW_LIST = (
    r"^[0-9]+$",  # a number
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}(?![a-z])|[/_-]++[0-9]*+)++[0-9]{0,4}$",  # words, names, paths
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # a UUID
    r"^sha(?:1|256|384|512)-",  # a published integrity hash
    r"(?i)01234567|abcdefgh|qwertyui",  # sequential characters or a keyboard row
    r"(?i)example|placeholder|changeme|redacted",  # a placeholder
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of a string.

    For character counts c, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step
    changes only two counts, so the sum is updated incrementally.
    """
    weight = [count * math.log2(count or 1) for count in range(window + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for index, incoming in enumerate(candidate):
        counts[incoming] += 1
        total += weight[counts[incoming]] - weight[counts[incoming] - 1]
        if index + 1 >= window:
            yield (weight[window] - total) / window
            outgoing = candidate[index + 1 - window]
            counts[outgoing] -= 1
            total += weight[counts[outgoing]] - weight[counts[outgoing] + 1]


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. The allow-list suppresses entropy findings, never pattern matches.

    Patterns and alphabets must be valid in both Python's ``re`` and RE2, which prefilters the
    texts before the full scan.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def findings(self, text: str) -> list[Finding]:
        """Return a text's secrets sorted by start, then by pattern order with entropy last."""
        findings = [
            Finding(rule.kind, *match.span())
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[match.lastindex or 0]) >= rule.min_value
        ]
        findings += [
            Finding(ENTROPY, *span)
            for span in _merge_spans(sorted(self._random_runs(text)))
        ]
        return sorted(findings, key=lambda finding: finding.start)

    def _random_runs(self, text: str) -> Iterator[list[int]]:
        """Yield high-entropy windows, merged incrementally as an encoded file can have millions."""
        for char_class in self.classes:
            for candidate in re.finditer(char_class.pattern, text):
                if any(re.search(pattern, candidate[0]) for pattern in self.allow_list):
                    continue
                entropies = window_entropies(candidate[0], char_class.window)
                yield from _merge_spans(
                    (start, start + char_class.window)
                    for start, entropy in enumerate(entropies, candidate.start())
                    if entropy >= char_class.min_entropy
                )

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text in an Arrow array."""
        prefilter = "|".join(rule.pattern for rule in (*self.shapes, *self.classes))
        findings: list[list[Finding]] = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[row] = self.findings(texts[row].as_py())
        return findings


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``, an array of the ``kind, start, end`` findings in each full ``text``.

    Rows are scanned independently, so duplicates are preserved and other columns have no effect.
    An existing ``secrets`` column is replaced. A null or empty text produces an empty array.
    """
    scan_udf = text_udf(
        lambda texts: pa.array(scanner.scan(texts), _FINDINGS_TYPE),
        "array<struct<kind: string, start: bigint, end: bigint>>",
    )
    return docs.withColumn("secrets", scan_udf(valid_text()))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``; overlapping secrets share one mask.

    All rows, other columns and null texts are preserved.
    """

    def redact_text(text: str | None, findings: list[Finding]) -> str | None:
        if not findings:
            return text
        spans = _merge_spans([(finding.start, finding.end) for finding in findings])
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        return mask.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), scanner.scan(texts)), pa.string()
        )

    return docs.withColumn("text", text_udf(redact_batch, "string")(valid_text()))
