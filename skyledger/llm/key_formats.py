"""Distinguish private keys and signed tokens from other high-entropy strings by parsing their decoded bytes."""

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP (RFC 9580): the secret key packet tag, its versions, and the public-key algorithm IDs.
_PGP_SECRET_KEY, _PGP_VERSIONS = 5, (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Signature sizes in bytes for fixed-length JSON Web Algorithms (RFC 7518 and RFC 8037). RSA uses 128 or more.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}
_RSA_ALGORITHMS = ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512")


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    body = text.rstrip("=")
    try:
        return base64.b64decode(
            body + "=" * (-len(body) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key format if all of ``data`` parses as a private key, otherwise None.

    Public keys and certificates are ignored because they are not secrets. Truncated keys and keys with trailing
    bytes fail to parse.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data)
        return _detect_pgp_kind(data) if data[:1] >= b"\x80" else _detect_der_kind(data)
    except ValueError:
        return None


def is_encrypted(cipher_header: str, data: bytes) -> bool:
    """Check that ``data`` is block-aligned for the cipher in a header such as ``AES-128-CBC,<hex>`` (RFC 1423)."""
    cipher, _, iv = cipher_header.partition(",")
    block_size = 8 if cipher.startswith("DES") else 16
    valid_lengths = (
        len(from_hex(iv)) == block_size
        and len(data) >= 3 * block_size
        and len(data) % block_size == 0
    )
    return valid_lengths and cipher.endswith("-CBC")


def is_signed_jwt(header: str, claims: str, signature: str) -> bool:
    """Check that the parts form a JSON Web Token whose signature length matches the algorithm in its header."""
    fields = _decode_json_object(header)
    if fields is None or _decode_json_object(claims) is None:
        return False
    algorithm = str(fields.get("alg"))
    length = len(from_base64(signature))
    return (
        length >= 128
        if algorithm in _RSA_ALGORITHMS
        else length in _SIGNATURE_BYTES.get(algorithm, ())
    )


def _decode_json_object(encoded: str) -> dict | None:
    try:
        value = json.loads(from_base64(encoded))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _detect_der_kind(data: bytes) -> str | None:
    ((outer_tag, body),) = _parse_der_elements(data)
    if outer_tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_elements(body))
    has_version = tags[0] == _INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if has_version and tags[:2] == (_INTEGER, _OCTETS) and len(values[1]) >= 20:
        return "ec_key"
    if has_version and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, value), *_ = _parse_der_elements(identifier)
    return value if tag == _OBJECT_ID else b""


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` as consecutive DER elements and return their (tag, value) pairs."""
    reader, elements = _Reader(data), []
    while not reader.at_end():
        tag, length = reader.take(2)
        elements.append(
            (
                tag,
                reader.take(length if length < 0x80 else reader.number(length - 0x80)),
            )
        )
    return elements


def _detect_openssh_kind(data: bytes) -> str | None:
    """Detect an OpenSSH key by its layout: cipher, KDF name, KDF options, key count, public keys, private section."""
    reader = _Reader(data[len(_OPENSSH_MAGIC) :])
    for _ in range(3):
        reader.take(reader.number(4))
    num_keys = reader.number(4)
    for _ in range(num_keys + 1):
        reader.take(reader.number(4))
    return "openssh_key" if num_keys and reader.at_end() else None


def _detect_pgp_kind(data: bytes) -> str | None:
    """Detect a PGP key: complete packets only, starting with a secret key (version, 4-byte timestamp, algorithm)."""
    reader = _Reader(data)
    tag, body = _read_pgp_packet(reader)
    if (
        tag != _PGP_SECRET_KEY
        or len(body) < 38
        or body[0] not in _PGP_VERSIONS
        or body[5] not in _PGP_ALGORITHMS
    ):
        return None
    while not reader.at_end():
        _read_pgp_packet(reader)
    return "pgp_key"


def _read_pgp_packet(reader: "_Reader") -> tuple[int, bytes]:
    """Read the next packet and return its tag and body. Supports the legacy and current header formats."""
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet header")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length >= 192:
        length = (
            reader.number(4)
            if length == 255
            else (length - 192) * 256 + reader.number(1) + 192
        )
    return header & 0x3F, reader.take(length)


class _Reader:
    def __init__(self, data: bytes):
        self._data, self._at = data, 0

    def take(self, count: int) -> bytes:
        self._at += count
        if self._at > len(self._data):
            raise ValueError("a length reaches beyond the data")
        return self._data[self._at - count : self._at]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def at_end(self) -> bool:
        return self._at == len(self._data)
