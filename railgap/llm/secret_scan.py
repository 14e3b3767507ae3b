"""Detect credentials using regex patterns and a compression-based entropy estimate.

Three patterns match well-known secret formats. Any other string in a sensitive context is a candidate,
and is reported as *novel* if it adds enough bytes to the zstandard-compressed surrounding text, given
a dictionary of common identifiers. Names, placeholders and references to nearby variables compress
well; random keys do not.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from railgap.llm.tables import doc_id, text

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL_KIND = "novel"

# Sensitive contexts: a value after a credential keyword, a URL password, and the body of a private key.
SECRET_KEYWORDS = "auth|basic|bearer|cookie|credential|key|passphrase|passw|private|pwd|salt|secret|session|signature|token"
SENSITIVE_CONTEXT_PATTERNS = (
    rf"""(?i:{SECRET_KEYWORDS})[\w-]{{0,24}}["'\]]{{0,2}}(?:\x20*(?:=>|:=|[:=(,>])\x20*|\x20is\x20|\x20)["']?"""
    r"([\w+/.=~!@#$%^&*-]{11,}[\w+/=])",
    r"://[^\s:/@]+:([^\s/@]{12,})@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{30,}[A-Za-z0-9+/=])",
)

# Common words in the identifiers and placeholders found in code and configuration.
IDENTIFIERS = """
    access account address admin application authentication authorization backend bucket buffer cache
    callback certificate change client cluster config configuration connection content context cookie
    credentials current customer database default development directory dummy enabled encoded encryption
    endpoint environ environment example expiration factory field file generate getenv handler header here
    identifier index insert instance internal length local manager message method name number object
    options parameter password path placeholder primary private production profile project property
    provider public random redacted refresh region replace request required resource response sample
    secret server service session settings signature signing staging storage string system test timeout
    token undefined user username value variable version your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()

CONTEXT_CHARS = 512
COMPRESSION_LEVEL = 9
# Without compressible padding, zstandard stores a short context uncompressed and every byte costs the same.
COMPRESSION_PREFIX = b" " * 64
FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "marginal_bytes": pa.int64(),
    }
)
SCHEMA = "doc_id long, findings array<struct<kind: string, start: long, end: long, marginal_bytes: long>>"


class _SecretScanner:
    def __init__(
        self, identifiers: Sequence[str], base_bytes: float, bytes_per_char: float
    ):
        case_variants = (
            to_case(word)
            for to_case in (str.upper, str.title, str.lower)
            for word in identifiers
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            "_".join(case_variants).encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_content_size=False
        ).compress
        self._shapes = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        ]
        self._places = re.compile("|".join(SENSITIVE_CONTEXT_PATTERNS), re.ASCII)
        self._least_bytes = base_bytes
        self._bytes_per_char = bytes_per_char

    def findings(self, document: str) -> list[tuple[str, int, int, int]]:
        results = []
        is_reported = np.zeros(len(document), bool)
        for kind, pattern, min_length in self._shapes:
            for match in pattern.finditer(document):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    results.append(
                        (
                            kind,
                            *match.span(),
                            self._marginal_bytes(document, start, end),
                        )
                    )
                    is_reported[start:end] = True
        for start, end in _find_last_group_spans(self._places, document):
            if not is_reported[start:end].all():
                marginal_bytes = self._marginal_bytes(document, start, end)
                if marginal_bytes >= self._least_bytes + self._bytes_per_char * (
                    end - start
                ):
                    results.append((NOVEL_KIND, start, end, marginal_bytes))
        return sorted(results, key=lambda finding: finding[1])

    def _marginal_bytes(self, document: str, start: int, end: int) -> int:
        candidate = document[start:end]
        surrounding_text = (
            document[max(0, start - CONTEXT_CHARS) : start]
            + document[end : end + CONTEXT_CHARS]
        )
        # Strip other copies of the candidate, or a repeated key would compress against itself.
        context = COMPRESSION_PREFIX + surrounding_text.replace(candidate, "").encode()
        return len(self._compress(context + candidate.encode())) - len(
            self._compress(context)
        )


def _find_last_group_spans(
    pattern: re.Pattern, document: str
) -> Iterator[tuple[int, int]]:
    return (match.span(match.lastindex) for match in pattern.finditer(document))


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = IDENTIFIERS,
    base_bytes: float = 7.0,
    bytes_per_char: float = 0.5,
) -> DataFrame:
    """Scan for secrets, returning ``doc_id`` and ``findings`` for each input row.

    A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the
    ``marginal_bytes`` that its secret adds to the compressed context. Findings are sorted by ``start``,
    then by kind in ``SECRET_PATTERNS`` order with ``novel`` last. An assignment spans from its name to
    the end of its value, but only the value counts as the secret.

    A candidate is ``novel`` if it adds at least ``base_bytes + bytes_per_char * length`` bytes. Random
    hex, the most compressible kind of key, needs half a byte per character.

    Secret values are never returned. Null and empty texts have no findings, and duplicate rows are
    reported separately. No shuffle is required.
    """
    prefilter_pattern = "|".join(
        [
            *(pattern for pattern, _ in SECRET_PATTERNS.values()),
            *SENSITIVE_CONTEXT_PATTERNS,
        ]
    ).replace(r"\s+", r"[\s\v]+")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _SecretScanner(identifiers, base_bytes, bytes_per_char)
        for batch in batches:
            texts = batch["text"]
            has_match = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
            findings = [
                scanner.findings(texts[row].as_py()) if matched else []
                for row, matched in enumerate(has_match)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, pa.list_(FINDING_TYPE)),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(scan_partition, SCHEMA)
