"""Detect secrets in text: three kinds by regex alone, and keys and tokens by decoding and validating them."""

import re
from collections.abc import Iterator
from itertools import accumulate, chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.batches import map_slices
from skyledger.llm.columns import text_or_empty
from skyledger.llm.key_formats import (
    from_base64,
    from_hex,
    is_encrypted,
    is_signed_jwt,
    detect_private_key_kind,
)

Span = tuple[str, int, int]

# Kinds reported on a regex match alone: a password or token assignment, a cloud access key id and a hex string.
PLAIN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_RE = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_ACCESS_KEY_RE = re.compile("AKIA[A-Z0-9]{14,}")
_HEX_RE = re.compile("[0-9a-f]{16,}")
_MIN_ASSIGNED_LENGTH = 12

# Candidates reported only if they parse: an ASCII-armoured block, single-line base64 or hex, line-wrapped base64
# or hex, and dot-separated base64 that starts like an encoded JSON object.
_ARMOUR_START_PATTERN = "-----BEGIN [A-Z0-9 ]+-----"
_ARMOURED_RE = re.compile(
    _ARMOUR_START_PATTERN + "((?:[^-]++|-(?!----))++)-----END [A-Z0-9 ]+-----"
)
_BASE64_RE = re.compile("[A-Za-z0-9+/_-]{52,}={0,2}")
_WRAPPED_BASE64_RE = re.compile(
    r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{60,76}+(?:(?:\s|\\[rn])++[A-Za-z0-9+/]{60,76}+={0,2})*+"
)
_LAST_LINE_RE = re.compile(r"(?:\s|\\[rn])++[A-Za-z0-9+/=]++")
_JWT_CANDIDATE_RE = re.compile("(?:eyJ|eyA|ewo)[A-Za-z0-9_.-]{40,}")
_LINE_END_RE = re.compile(r"\\++[rn]?|[\r\n]")
_CHECKSUM_RE = re.compile("=[A-Za-z0-9+/]{4}$")

_PREFILTER_PATTERN = "|".join(
    [
        _ARMOUR_START_PATTERN,
        *(
            pattern.pattern
            for pattern in (
                _ASSIGNMENT_RE,
                _ACCESS_KEY_RE,
                _HEX_RE,
                _BASE64_RE,
                _JWT_CANDIDATE_RE,
            )
        ),
    ]
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``secrets`` column: the (kind, start, end) of each secret in the full text, in code points, end exclusive.

    The :data:`PLAIN_KINDS` are leftmost matches, non-overlapping within a kind; an ``assign`` span covers the name
    and a value of at least 12 characters. The other kinds are validated first. ``rsa_key``, ``dsa_key``, ``ec_key``,
    ``pkcs8_key``, ``encrypted_key``, ``openssh_key`` and ``pgp_key`` must decode from single- or multi-line base64
    or hex to a structure with consistent nested lengths. A fully encrypted key must be consistent with the cipher
    in its armour header, and a ``signed_token`` header must be consistent with its signature. These kinds are also
    detected inside nested encodings.

    Spans are sorted by start; on a tie the plain kinds come first, in the order listed. Null or empty text has no
    spans. Rows are scanned independently, so duplicate rows get the same result.
    """
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets",
        map_slices(_scan_batch, text_or_empty(text_column), spans_type, 2**23),
    )


def _scan_batch(texts: pa.Array) -> pa.Array:
    """Prefilter the batch in one vectorized regex pass, then scan only the matching texts in Python."""
    spans_by_row = [[] for _ in range(len(texts))]
    # Select candidates by index: masking the other rows with ``if_else`` corrupts the strings of a sliced array.
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        spans_by_row[row] = sorted(
            [*_find_plain_spans(text), *_find_validated_spans(text)],
            key=lambda span: span[1],
        )
    return pa.array(spans_by_row, _SPANS_TYPE)


def _find_plain_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGNMENT_RE.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    )
    yield from (("access", *match.span()) for match in _ACCESS_KEY_RE.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX_RE.finditer(text))


def _find_validated_spans(text: str) -> Iterator[Span]:
    offset = 0
    for block in _ARMOURED_RE.finditer(text):
        if kind := _detect_armoured_kind(block[1]):
            yield from _find_unarmoured_spans(text, offset, block.start())
            yield kind, *block.span()
            offset = block.end()
    yield from _find_unarmoured_spans(text, offset, len(text))
    yield from _find_jwt_spans(text)


def _detect_armoured_kind(body: str) -> str | None:
    """Return the kind of key in an armoured block, if any. Lines with a colon are headers; OpenPGP appends a checksum."""
    lines = [line.partition(":") for line in _LINE_END_RE.split(body)]
    headers = {name.strip(): value.strip() for name, colon, value in lines if colon}
    data = from_base64(
        _CHECKSUM_RE.sub(
            "", _unwrap_lines(" ".join(line for line, colon, _ in lines if not colon))
        )
    )
    return (
        "encrypted_key"
        if is_encrypted(headers.get("DEK-Info", ""), data)
        else detect_private_key_kind(data)
    )


def _find_unarmoured_spans(text: str, start: int, end: int) -> Iterator[Span]:
    for match in _BASE64_RE.finditer(text, start, end):
        yield from _validate_encoded_span(text, match.start(), [match.end()])
    for block in _WRAPPED_BASE64_RE.finditer(text, start, end):
        # The token after the full lines may be a short last line or an unrelated word, so try parsing both ways.
        candidate_ends = [] if _BASE64_RE.fullmatch(block[0]) else [block.end()]
        if last_line := _LAST_LINE_RE.match(text, block.end(), end):
            candidate_ends.insert(0, last_line.end())
        yield from _validate_encoded_span(text, block.start(), candidate_ends)


def _validate_encoded_span(
    text: str, start: int, candidate_ends: list[int]
) -> Iterator[Span]:
    """Yield the first candidate span that decodes to a key or, failing that, to text containing a secret.

    Only the first decoded candidate is scanned recursively, to avoid exponential time on deeply nested encodings.
    """
    candidates = ((end, _unwrap_lines(text[start:end])) for end in candidate_ends)
    decoded = [
        (end, data)
        for end, encoded in candidates
        if (data := from_hex(encoded) or from_base64(encoded))
    ]
    key_spans = (
        (kind, start, end)
        for end, data in decoded
        if (kind := detect_private_key_kind(data))
    )
    nested_spans = (
        (span[0], start, end)
        for end, data in decoded[:1]
        for span in _find_validated_spans(data.decode("latin-1"))
    )
    return islice(chain(key_spans, nested_spans), 1)


def _unwrap_lines(text: str) -> str:
    return "".join(_LINE_END_RE.sub("", text).split())


def _find_jwt_spans(text: str) -> Iterator[Span]:
    for match in _JWT_CANDIDATE_RE.finditer(text):
        parts = match[0].split(".")
        starts = list(
            accumulate((len(part) + 1 for part in parts), initial=match.start())
        )
        for i in range(len(parts) - 2):
            if is_signed_jwt(*parts[i : i + 3]):
                yield "signed_token", starts[i], starts[i + 3] - 1
