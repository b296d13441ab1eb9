"""Detect private keys and signed tokens by validating their decoded bytes."""

import base64
import json
import re

# One-letter codes for DER tags, used in the patterns below: integer, bit string, octet string,
# object identifier, sequence, and the optional context-specific fields [0] and [1].
_DER_TAGS = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "x",
    0xA1: "y",
    0x81: "y",
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PEM_PATTERN = re.compile(
    rb"-----BEGIN ([A-Z0-9 ]+)-----([A-Za-z0-9+/=\s]+)-----END \1-----(?:\r?\n)?"
)
# Valid signature lengths in bytes, by algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


class _MalformedKeyError(Exception):
    """Raised when a length field points past the end of the enclosing buffer."""


def decode_base64(text: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a dangling final character."""
    valid_length = len(text) - (len(text) % 4 == 1)
    return base64.urlsafe_b64decode(text[:valid_length] + "==")


def private_key_length(content: bytes) -> int | None:
    """Return the byte length of the private key at the start of `content`, or None if absent.

    Supports PKCS #1, DSA, SEC 1, plain and encrypted PKCS #8, and OpenSSH keys, either raw or
    PEM-encoded. Returns None for public keys, certificates and truncated keys.
    """
    if pem_match := _PEM_PATTERN.match(content):
        base64_body = re.sub(rb"[=\s]", b"", pem_match[2]).decode()
        return (
            pem_match.end() if private_key_length(decode_base64(base64_body)) else None
        )
    try:
        if content.startswith(_OPENSSH_MAGIC):
            return _openssh_key_length(content)
        tag, body, end = _parse_der_element(content, 0)
        return end if tag == "s" and _is_der_key(body) else None
    except _MalformedKeyError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Check that the header is JSON with a known algorithm and the signature length matches it."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return len(decode_base64(signature)) in _SIGNATURE_BYTES[algorithm]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _read_bytes(content: bytes, start: int, length: int) -> tuple[bytes, int]:
    if start + length > len(content):
        raise _MalformedKeyError
    return content[start : start + length], start + length


def _parse_der_element(content: bytes, start: int) -> tuple[str, bytes, int]:
    """Return the tag, body and end offset of the DER element at `start`."""
    (tag, length), offset = _read_bytes(content, start, 2)
    if length >= 0x80:
        length_bytes, offset = _read_bytes(content, offset, length - 0x80)
        length = int.from_bytes(length_bytes)
    return _DER_TAGS.get(tag, "?"), *_read_bytes(content, offset, length)


def _parse_der_fields(body: bytes) -> tuple[str, list[bytes]]:
    """Return the tags and bodies of the DER elements in `body`, which must span it exactly."""
    tags, fields, offset = [], [], 0
    while offset < len(body):
        tag, field, offset = _parse_der_element(body, offset)
        tags.append(tag)
        fields.append(field)
    return "".join(tags), fields


def _is_der_key(body: bytes) -> bool:
    tags, fields = _parse_der_fields(body)
    if tags == "so":
        scheme_tags, scheme_fields = _parse_der_fields(fields[0])
        return scheme_tags == "ds" and scheme_fields[0].startswith(_ENCRYPTION_SCHEMES)
    if not tags or fields[0] not in (b"\0", b"\1"):
        return False
    if re.fullmatch("isox?y?", tags):
        algorithm_tags = _parse_der_fields(fields[1])[0]
        key_tags = _parse_der_fields(fields[2])[0]
        return algorithm_tags.startswith("d") and key_tags in ("s", "o", "i")
    return bool(re.fullmatch("i{9}s?|i{6}|iox?y?", tags)) and len(fields[1]) >= 20


def _openssh_key_length(content: bytes) -> int | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            length_bytes, offset = _read_bytes(content, offset, 4)
            _, offset = _read_bytes(content, offset, int.from_bytes(length_bytes))
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private key section.
    key_count_bytes, offset = _read_bytes(
        content, skip_strings(len(_OPENSSH_MAGIC), 3), 4
    )
    return (
        skip_strings(offset, int.from_bytes(key_count_bytes) + 1)
        if any(key_count_bytes)
        else None
    )
