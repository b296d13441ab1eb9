"""Detect credentials in text by regex matching and by decoding candidate keys and tokens."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from transitlake.llm.key_formats import (
    decode_base64,
    is_signed_token,
    private_key_length,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# Encoded keys are wrapped with literal newlines, or escaped ones inside JSON and source code.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
# Text extraction often turns those newlines into spaces.
_BASE64_BLOCK = rf"{_BASE64_CHAR}{{60,}}(?:\x20{_BASE64_CHAR}{{60,}})*(?:\x20{_BASE64_CHAR}+)?(?:{_LINE_BREAK}{_BASE64_CHAR}+)*"
_BASE64_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64_CHAR}+)")
_HEX_DIGITS = re.compile("(?:[0-9a-fA-F]{2})+")
_PADDING = re.compile("={0,2}")
_PEM_HEADER = re.compile(rf"-----BEGIN [A-Z0-9 ]+-----(?:{_LINE_BREAK}|\x20)?\Z")
_PEM_FOOTER = re.compile(rf"(?:{_LINE_BREAK}|\x20)?-----END [A-Z0-9 ]+-----")
_PEM_SEARCH_WINDOW = 128
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[int, int]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its secret `spans` (kind, start, end), sorted by start.

    Offsets are in code points, and the end is exclusive. Spans with the same start follow the order
    of `KINDS`, and spans of different kinds may overlap.

    - `assign`: a password, secret, token or API key set to a value of at least 8 characters.
    - `access`: `AKIA` followed by at least 12 upper-case letters or digits.
    - `hex`: at least 32 lower-case hexadecimal digits.
    - `private_key`: base64 or hex that decodes to a private key, including any PEM header and
      footer. Also matches a whole PEM file that was encoded again, as in cluster manifests.
    - `signed_token`: a JSON Web Token whose header algorithm is consistent with its signature.

    Text is scanned in full regardless of length, and null or empty text has no spans. Duplicate
    rows are each reported, other columns are ignored, and empty input gives an empty result.
    """
    scan_udf = arrow_udf(
        _find_secret_spans, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", scan_udf("text").alias("spans"))


def _match_span(match: re.Match) -> Iterator[Span]:
    yield match.span()


def _long_value_spans(match: re.Match) -> Iterator[Span]:
    if len(match[2]) >= 8:
        yield match.span()


def _jwt_spans(match: re.Match) -> Iterator[Span]:
    """Yield the span of any three consecutive dot-separated parts that form a signed JWT."""
    parts, start = match[1].split("."), match.start(1)
    for header, claims, signature in zip(parts, parts[1:], parts[2:]):
        if is_signed_token(header, signature):
            yield start, start + len(header) + len(claims) + len(signature) + 2
        start += len(header) + 1


def _private_key_spans(match: re.Match) -> Iterator[Span]:
    """Yield spans of keys that start a line of an encoded block, sized by their parsed lengths."""
    text = match.string
    line_spans = [line.span(1) for line in _BASE64_LINE.finditer(text, *match.span())]
    encoded = "".join(text[start:end] for start, end in line_spans)
    offset = remaining = 0
    for start, end in line_spans:
        if not remaining:
            key_start = start
            remaining = _encoded_key_length(encoded, offset)
        if 0 < remaining <= end - start:
            yield _extend_to_pem_armor(
                text, key_start, _PADDING.match(text, start + remaining).end()
            )
        offset = offset + end - start
        remaining = max(remaining - (end - start), 0)


def _encoded_key_length(encoded: str, offset: int) -> int:
    """Return the character length of the hex or base64 private key at `offset`, or 0 if none."""
    # DER, OpenSSH and PEM data must start with these prefixes. Any real key fits a two-byte length.
    if encoded.startswith(("30", "6f70", "6F70", "2d2d", "2D2D"), offset):
        decoded = bytes.fromhex(_HEX_DIGITS.match(encoded, offset, offset + 2**17)[0])
        return 2 * (private_key_length(decoded) or 0)
    if encoded.startswith(("M", "b3Bl", "LS0t"), offset):
        decoded = decode_base64(encoded[offset : offset + 2**17])
        return -(-4 * (private_key_length(decoded) or 0) // 3)
    return 0


def _extend_to_pem_armor(text: str, start: int, end: int) -> Span:
    header = _PEM_HEADER.search(text, max(start - _PEM_SEARCH_WINDOW, 0), start)
    footer = _PEM_FOOTER.match(text, end)
    return header.start() if header else start, footer.end() if footer else end


class _Detector(NamedTuple):
    """A candidate regex, valid in both RE2 and Python, and a function to validate its matches."""

    kind: str
    pattern: str
    confirm: Callable[[re.Match], Iterator[Span]]


_DETECTORS = (
    _Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        _long_value_spans,
    ),
    _Detector("access", "AKIA[A-Z0-9]{12,}", _match_span),
    _Detector("hex", "[0-9a-f]{32,}", _match_span),
    _Detector("private_key", rf"(?:\\n)?{_BASE64_BLOCK}", _private_key_spans),
    _Detector(
        "signed_token", r"(?:^|[^\w-])(e[wy][\w-]{14,}(?:\.[\w-]*){2,})", _jwt_spans
    ),
)


def _find_secret_spans(texts: pa.Array) -> pa.Array:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, confirm in _DETECTORS:
        # Prefilter the whole batch with RE2, so Python only scans the few texts with a candidate.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                (kind, *span) for match in matches for span in confirm(match)
            ]
    return pa.array(
        (sorted(spans, key=lambda span: span[1]) for spans in spans_by_row), _SPANS_TYPE
    )
