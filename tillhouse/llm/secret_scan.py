"""Detect and redact credentials in text using regex patterns and Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.batches import append_derived_columns, python_values

SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"


class SecretPattern(NamedTuple):
    """A regex for a known secret format. Group 1 captures the secret, which is ignored if under ``min_chars``."""

    kind: str
    pattern: str
    min_chars: int


class CharacterClass(NamedTuple):
    """An alphabet for random keys, with the entropy threshold (bits per character) for flagging a window.

    A key must also match ``mixed``, which excludes ordinary words and numbers.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    mixed: str


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0, r"(?=.*\d)(?=.*\D)"),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.7, r"(?=.*\d)(?=.*[G-Z])"),
    CharacterClass(
        "entropy_base64", "A-Za-z0-9+/_-", 24, 4.0, r"(?=.*\d)(?=.*[a-z])(?=.*[A-Z])"
    ),
)
# High-entropy false positives: placeholders, documented sample keys, alphabets, UUIDs, checksums and
# inline images. Each pattern is searched within a candidate and suppresses only the span it matches.
ALLOWLIST_PATTERNS = (
    r"(?i)example|sample|dummy|placeholder|changeme|x{6,}",
    r"^.*EXAMPLE(KEY)?$",
    r"(?i)abcdefgh(ijklmnopqrstuvwxyz)?|01234567(89)?|qwertyui(opasdfghjklzxcvbnm)?",
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^sha(1|256|384|512)-.*",
    r"^(iVBORw0KGgo|/9j/|R0lGOD).*",
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. ``allowed`` suppresses entropy findings only, never known-pattern matches.

    With ``whole_matches``, a pattern's span covers the full match, such as ``token=...``, instead of just the secret.
    """

    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> list[list[Secret]]:
        """Return each text's secrets, sorted by start offset and then by pattern and character class order."""
        strings = python_values(texts)
        findings: list[list[Secret]] = [[] for _ in strings]
        group = 0 if self.whole_matches else 1
        for rule in self.forms:
            for row in _rows_matching(texts, rule.pattern):
                matches = re.finditer(rule.pattern, strings[row], re.ASCII)
                findings[row] += [
                    Secret(rule.kind, *m.span(group))
                    for m in matches
                    if len(m[1]) >= rule.min_chars
                ]
        if self.classes:
            alphabets = "|".join(
                f"[{char_class.alphabet}]" for char_class in self.classes
            )
            candidate_pattern = f"(?:{alphabets}){{{min(char_class.window for char_class in self.classes)},}}"
            for row in _rows_matching(texts, candidate_pattern):
                findings[row] += self._random_strings(
                    strings[row], candidate_pattern, findings[row]
                )
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def _random_strings(
        self, text: str, candidate_pattern: str, known_secrets: list[Secret]
    ) -> list[Secret]:
        covered = bytearray(len(text))
        for secret in known_secrets:
            covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
        findings = []
        for match in re.finditer(candidate_pattern, text):
            masked = self._without_allowed(match[0])
            offset = match.start()
            for char_class in self.classes:
                for run in re.finditer(
                    f"[{char_class.alphabet}]{{{char_class.window},}}", masked
                ):
                    start = offset + run.start()
                    end = offset + run.end()
                    if 0 in covered[start:end] and _has_high_entropy(
                        run[0], char_class
                    ):
                        covered[start:end] = b"\1" * (end - start)
                        findings.append(Secret(char_class.kind, start, end))
        return findings

    def _without_allowed(self, candidate: str) -> str:
        """Mask allowlisted spans so that only the windows overlapping them are skipped."""
        characters = list(candidate)
        for pattern in self.allowed:
            for match in re.finditer(pattern, candidate):
                characters[match.start() : match.end()] = "\0" * len(match[0])
        return "".join(characters)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each finding's kind, start and exclusive end in code points.

    Each row is scanned independently and in full, without a shuffle, so null or duplicate ids are allowed.
    Null or empty text yields no findings. Findings from different patterns may overlap.
    """
    return append_derived_columns(
        docs, text_column, lambda texts: [scanner.scan(texts)], SECRETS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
    text_column: str = "text",
) -> DataFrame:
    """Like ``find_secrets``, but also add ``redacted``: the text with each merged secret span replaced by ``marker``."""

    def redact_batch(texts: pa.Array) -> list[list]:
        findings = scanner.scan(texts)
        return [
            findings,
            [
                marker.join(_non_secret_segments(text, secrets))
                for text, secrets in zip(python_values(texts), findings)
            ],
        ]

    return append_derived_columns(
        docs, text_column, redact_batch, f"{SECRETS_SCHEMA}, redacted string"
    )


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, updating character counts incrementally."""
    increments = _entropy_increments(window)
    counts, count_log_sum = Counter(), 0.0
    for position, incoming in enumerate(value):
        if position >= window:
            outgoing = value[position - window]
            counts[outgoing] -= 1
            count_log_sum -= increments[counts[outgoing]]
        count_log_sum += increments[counts[incoming]]
        counts[incoming] += 1
        if position >= window - 1:
            yield math.log2(window) - count_log_sum / window


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in c * log2(c) from incrementing c, for each count c below ``window``."""
    return [
        (count + 1) * math.log2(count + 1) - count * math.log2(count or 1)
        for count in range(window)
    ]


def _has_high_entropy(value: str, char_class: CharacterClass) -> bool:
    return bool(re.match(char_class.mixed, value)) and any(
        entropy >= char_class.min_bits
        for entropy in window_entropies(value, char_class.window)
    )


def _rows_matching(texts: pa.Array, pattern: str) -> list[int]:
    """Return matching row indices. Arrow's linear-time regex filters out most texts before Python extracts spans."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _non_secret_segments(text: str, secrets: list[Secret]) -> Iterator[str]:
    prev_end = None
    for secret in secrets:
        if prev_end is None or secret.start > prev_end:
            yield text[prev_end : secret.start]
        prev_end = max(prev_end or 0, secret.end)
    yield text[prev_end:]
