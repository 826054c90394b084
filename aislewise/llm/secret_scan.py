"""Detect credentials in text using known patterns and token efficiency.

A BPE vocabulary encodes natural words and identifiers at three or more characters per token, while
a random key splits into tokens of one or two characters. Each long run of key characters is
therefore encoded and flagged if its characters-per-token ratio is low. Digest and identifier
formats are allowlisted because they are random but not secret.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.spans import split_around_spans, merge_spans
from aislewise.llm.tasks import sanitized_text, with_computed_columns
from aislewise.llm.tokenization import vocabulary_file

KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Maps each kind to (pattern, minimum secret length). Group 1 captures the secret.
_SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 12),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
_PREFILTER_PATTERN = rf"{_ASSIGNMENT}|AKIA|[0-9a-f]{{16}}"
_KEY_CHARACTER = r"[A-Za-z0-9+/_-]"

# Strings that look random but are not sensitive.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?:[A-Za-z0-9]+[-_/])*(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}
        |[0-9a-f]{96}|[0-9a-f]{128})                                        # MD5 and SHA digests
    | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*                    # integrity values
    | (?:[A-Za-z0-9]*[-_/])*(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}) # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                           # ULIDs
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                            # content addresses
    | [0-9TZ+/_-]+                                                          # numbers and times
    | (?:[A-Z]?[a-z]*|[A-Z]{2,})(?:[+/_-](?:[A-Z]?[a-z]*|[A-Z]{2,}|[0-9]+))*=* # words and names
    """,
    re.VERBOSE,
)
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SecretScanner:
    """Scanner for known secret patterns and random-looking strings.

    A run of at least ``min_length`` key characters is considered random if it averages fewer than
    ``max_chars_per_token`` characters per token.

    ``vocabulary`` is a tiktoken rank file, needed only on the driver. By default an assignment's
    span covers just the value to redact; with ``whole_matches`` it starts at the keyword.
    """

    def __init__(
        self,
        vocabulary: str | Path | None = None,
        min_length: int = 20,
        max_chars_per_token: float = 1.85,
        whole_matches: bool = False,
    ) -> None:
        self._ranks = Path(
            vocabulary or vocabulary_file("byte_bpe_50k.tiktoken")
        ).read_bytes()
        self._max_ratio = max_chars_per_token
        self._span_group = 0 if whole_matches else 1
        self._candidate = re.compile(rf"{_KEY_CHARACTER}{{{min_length},}}={{0,2}}")
        self._suspicious = rf"{_PREFILTER_PATTERN}|{_KEY_CHARACTER}{{{min_length}}}"

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoding"
        }

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the findings for each text. A single-pass regex prefilter skips clean texts."""
        findings: list[list] = [[] for _ in range(len(texts))]
        has_candidate = pc.match_substring_regex(texts, self._suspicious)
        for row in np.flatnonzero(
            has_candidate.to_numpy(zero_copy_only=False)
        ).tolist():
            findings[row] = self.find(texts[row].as_py())
        return findings

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` code point spans, sorted by start, then ``KINDS`` order."""
        spans = [
            (kind, *match.span(self._span_group))
            for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        spans += list(self._random_strings(text, spans))
        return sorted(spans, key=lambda span: span[1])

    def characters_per_token(self, candidate: str) -> float:
        """Return the average number of characters per token.

        Long strings are encoded in chunks because BPE merging is slow on very long words.
        """
        chunks = (
            candidate[start : start + 1024] for start in range(0, len(candidate), 1024)
        )
        return len(candidate) / sum(
            len(self._encoding.encode_ordinary(chunk)) for chunk in chunks
        )

    def _random_strings(
        self, text: str, known_spans: list
    ) -> Iterator[tuple[str, int, int]]:
        covered = np.zeros(len(text), bool)
        for _, start, end in known_spans:
            covered[start:end] = True
        for match in self._candidate.finditer(text):
            if (
                not covered[match.start() : match.end()].all()
                and not _ALLOWLIST_PATTERN.fullmatch(match[0])
                and self.characters_per_token(match[0]) < self._max_ratio
            ):
                yield "random", *match.span()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "scan",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add ``secrets``, an array of half-open ``(kind, start, end)`` spans in code points.

    The kinds are:

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key.
    - ``access``: a cloud access key id.
    - ``hex``: 16 or more hexadecimal digits.
    - ``random``: a string with few characters per token, not already covered by the other kinds.

    Spans of different kinds may overlap. No shuffle is required.
    """
    scanner = scanner or SecretScanner()
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(
        docs,
        sanitized_text(),
        lambda texts: {"secrets": scanner.scan(texts)},
        schema,
        8 << 20,
    )


def redacted_text(mask: str = "[REDACTED]") -> Column:
    """Return the text with each secret replaced by ``mask``. Requires ``find_secrets`` output."""
    spans = merge_spans(F.col("secrets.start"), F.col("secrets.end"))
    segments = F.transform(
        split_around_spans(F.split("text", ""), spans), lambda x: F.array_join(x, "")
    )
    return F.when(F.size("secrets") > 0, F.array_join(segments, mask)).otherwise(
        F.col("text")
    )
