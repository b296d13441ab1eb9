"""Secret scanning tests. All keys and tokens are synthetic: random bytes in a valid structure."""

import base64
import hashlib
import json
import random
import re
import textwrap

from tests.llm.corpus import frame, make_edge_case_rows
from tests.support.compare import assert_rows
from transitlake.llm import queries
from transitlake.llm.secret_scan import PATTERN_KINDS, find_secrets

RNG = random.Random(6)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def by_patterns(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def find_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(find_secrets(frame(spark, enumerate(texts))).collect())
    return [list(map(tuple, row.spans)) for row in rows]


def find_validated_secrets(spark, texts: list[str]) -> list[list[tuple]]:
    return [
        [
            (kind, text[start:end])
            for kind, start, end in spans
            if kind not in PATTERN_KINDS
        ]
        for text, spans in zip(texts, find_spans(spark, texts))
    ]


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = [len(body)] if len(body) < 128 else [0x82, *len(body).to_bytes(2)]
    return bytes([tag, *length]) + body


def integers(count: int) -> bytes:
    return b"".join(encode_der(2, RNG.randbytes(64)) for _ in range(count))


def encode_base64(content: bytes) -> str:
    return base64.b64encode(content).decode()


def encode_pem(label: str, content: bytes, separator: str = "\n") -> str:
    lines = [
        f"-----BEGIN {label}-----",
        *textwrap.wrap(encode_base64(content), 64),
        f"-----END {label}-----",
    ]
    return separator.join(lines)


def token(header: object, signature_bytes: int) -> str:
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RNG.randbytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


VERSION = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
RSA = encode_der(0x30, VERSION, integers(8))
ED25519_KEY = encode_der(
    0x30, VERSION, ALGORITHM, encode_der(4, encode_der(4, RNG.randbytes(32)))
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, RNG.randbytes(32)),
    encode_der(0xA1, encode_der(3, RNG.randbytes(66))),
)
ENCRYPTION_SCHEME = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d01050d")),
    encode_der(0x30, integers(1)),
)
ENCRYPTED = encode_der(0x30, ENCRYPTION_SCHEME, encode_der(4, RNG.randbytes(80)))
OPENSSH = b"openssh-key-v1\0%b\0\0\0\1%b" % (
    encode_ssh_strings(b"none", b"none", b""),
    encode_ssh_strings(RNG.randbytes(51), RNG.randbytes(136)),
)


def test_sample_matches_reference_regexes(spark, sample, documents):
    def build_expected_row(doc_id: int, text: str, *_) -> tuple:
        spans = by_patterns(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_rows(
        queries.secret_findings(spark, sample),
        [build_expected_row(*doc) for doc in documents],
    )


def test_scan_matches_reference_regexes_on_random_text(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "𝒳",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789abcdef", "abc", "token=a", "-"]
    texts = ["".join(RNG.choices(fragments, k=40)) for _ in range(2000)]
    assert find_spans(spark, texts) == list(map(by_patterns, texts))


def test_detects_private_keys_in_all_encodings(spark):
    keys = [
        encode_pem("RSA PRIVATE KEY", RSA),
        encode_pem(
            "PRIVATE KEY",
            encode_der(0x30, VERSION, ALGORITHM, encode_der(4, RSA)),
            "\\n",
        ),
        encode_pem("EC PRIVATE KEY", EC_KEY, "\r\n    "),
        encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED),
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH),
        encode_pem("RSA PRIVATE KEY", RSA, " "),
        encode_base64(f"{encode_pem('EC PRIVATE KEY', EC_KEY)}\n".encode()),
        encode_pem("PRIVATE KEY", ED25519_KEY).encode().hex(),
        encode_base64(ED25519_KEY),
        base64.urlsafe_b64encode(RSA).decode(),
        EC_KEY.hex(),
        ED25519_KEY.hex().upper(),
    ]
    texts = [f"𝒳 key: {key}\nand more" for key in keys]
    assert find_validated_secrets(spark, texts) == [
        [("private_key", key)] for key in keys
    ]
    assert find_validated_secrets(spark, [f"{encode_base64(ED25519_KEY)}\n" * 2]) == [
        [("private_key", encode_base64(ED25519_KEY))] * 2
    ]


def test_detects_signed_jwts_by_header(spark):
    tokens = [token({"alg": "HS256"}, 32), token({"typ": "JWT", "alg": "RS256"}, 256)]
    texts = [f"Bearer {tokens[0]}.", tokens[1]]
    assert find_validated_secrets(spark, texts) == [
        [("signed_token", jwt)] for jwt in tokens
    ]


def test_validation_rejects_false_positives(spark):
    non_secrets = [
        encode_pem(
            "PUBLIC KEY", encode_der(0x30, ALGORITHM, encode_der(3, RNG.randbytes(70)))
        ),
        encode_pem("RSA PUBLIC KEY", encode_der(0x30, integers(2))),
        encode_pem(
            "CERTIFICATE",
            encode_der(
                0x30, encode_der(0x30, integers(3)), ALGORITHM, encode_der(3, bytes(64))
            ),
        ),
        encode_pem("RSA PRIVATE KEY", RSA[:-40]),
        encode_pem("RSA PRIVATE KEY", encode_der(0x30, VERSION, integers(8)[:-1])),
        encode_pem("OPENSSH PRIVATE KEY", OPENSSH[:-20]),
        encode_pem("RSA PRIVATE KEY", RSA[:-40], " "),
        encode_base64(
            encode_pem("RSA PUBLIC KEY", encode_der(0x30, integers(2))).encode()
        ),
        *(encode_base64(b"\x30" + RNG.randbytes(200)) for _ in range(200)),
        token({"alg": "none"}, 0),
        token({"alg": "HS256"}, 20),
        token({"alg": ["HS256"]}, 32),
        token({"name": "no algorithm"}, 32),
        "eyewitnessaccounts.example.com",
        "M" * 300_000,
        f"{'M' * 64}\n" * 5000,
    ]
    assert find_validated_secrets(spark, non_secrets) == [[]] * len(non_secrets)


def test_returns_every_edge_case_row_and_scans_long_texts_fully(spark):
    docs = [*make_edge_case_rows(), (1, "é" * 500_000 + " AKIA" + "X" * 16)]
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    trailing_span = {"kind": "access", "start": 500_001, "end": 500_021}
    assert_rows(find_secrets(frame(spark, docs)), [*expected, (1, [trailing_span])])
    assert_rows(find_secrets(frame(spark, [])), [])
