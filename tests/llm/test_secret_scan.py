"""All passwords, keys and tokens in this module are synthetic test data, not real credentials."""

import base64
import json
import random
import re

import pytest

from skyledger.llm.key_formats import detect_private_key_kind
from skyledger.llm.secret_scan import PLAIN_KINDS, scan_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_sentence,
    add_conflicting_columns,
)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


DER_INTEGER = encode_der(0x02, bytes(range(1, 65)))
DER_ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
SSH_HEADER = b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"")
# Version 4, creation time, algorithm ID and key material, followed by a user ID in the legacy packet format.
PGP_BODY = b"\4" + bytes(4) + b"\x16" + bytes(range(200))
PGP_USER = b"\xb4\6nobody"
KEYS = {
    "rsa_key": encode_der(0x30, encode_der(0x02, b"\0"), DER_INTEGER * 8),
    "dsa_key": encode_der(0x30, encode_der(0x02, b"\0"), DER_INTEGER * 5),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, bytes(32)),
        encode_der(0xA0, encode_der(0x06, bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        DER_ALGORITHM_IDENTIFIER,
        encode_der(0x04, encode_der(0x04, bytes(range(32)))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, bytes(64)),
    ),
    "openssh_key": SSH_HEADER + (1).to_bytes(4) + encode_ssh_strings(b"p", bytes(64)),
    "pgp_key": b"\xc5\xc0\x0e" + PGP_BODY,
}
PUBLIC_KEY = encode_der(0x30, DER_ALGORITHM_IDENTIFIER, encode_der(0x03, bytes(33)))


def armoured(data, line_break="\n"):
    lines = base64.encodebytes(data).decode().split()
    return line_break.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


def token(header, signature_length, claims=b'{"sub":"nobody"}'):
    parts = (json.dumps(header).encode(), claims, b"\xfb" * signature_length)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def scan_texts(spark, texts):
    rows = scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def scan_confirmed_secrets(spark, secrets):
    """Embed each secret in a sentence and return its confirmed matches as (kind, is_exact_span) pairs."""
    spans_per_text = scan_texts(spark, [f"😀 see {secret}. Done" for secret in secrets])
    return [
        [
            (kind, (start, end) == (6, 6 + len(secret)))
            for kind, start, end in spans
            if kind not in PLAIN_KINDS
        ]
        for secret, spans in zip(secrets, spans_per_text)
    ]


def test_plain_kinds_match_reference_regex_with_length_filter(spark):
    rng = random.Random(1)
    parts = "token API_key paſſword Secret = : \" ' AKIA ABCDEFG 0123456 abcdef01 é 😀 x".split() + [
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(2000)] + [
        "token=token: abcdefghijklmnop"
    ]
    patterns = [
        (
            "assign",
            r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]

    def find_reference_spans(text):
        for kind, regex, group, min_length in patterns:
            yield from (
                (kind, *match.span())
                for match in re.finditer(regex, text)
                if len(match[group]) >= min_length
            )

    expected = [
        sorted(find_reference_spans(text), key=lambda span: span[1]) for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(PLAIN_KINDS)
    assert scan_texts(spark, texts) == expected


@pytest.mark.parametrize(
    "written",
    [
        armoured,
        lambda key: armoured(key, "\\n"),
        lambda key: base64.b64encode(key).decode(),
        lambda key: key.hex().upper(),
        lambda key: base64.b64encode(armoured(key).encode()).decode(),
        lambda key: "\r\n  ".join(
            re.findall(".{1,64}", base64.b64encode(key).decode())
        ),
        lambda key: key.hex("\n", -30),
        lambda key: armoured(key)
        .replace("\n", "\nComment: made-up\n\n", 1)
        .replace("\n-----E", "\n=AAAA\n-----E"),
    ],
    ids=[
        "armoured",
        "in a JSON string",
        "base64",
        "hex",
        "encoded twice",
        "wrapped",
        "wrapped hex",
        "with headers",
    ],
)
def test_detects_private_keys_in_every_encoding(spark, written):
    assert scan_confirmed_secrets(spark, list(map(written, KEYS.values()))) == [
        [(kind, True)] for kind in KEYS
    ]


def test_ignores_private_key_lookalikes(spark):
    noise = random.Random(2).randbytes(300)
    wrong_inner_length = KEYS["rsa_key"].replace(DER_INTEGER[:3], b"\x02\x41\x01", 1)
    lookalikes = [
        armoured(data) for data in (noise, PUBLIC_KEY, wrong_inner_length)
    ] + [noise.hex(), "A" * 5000]
    assert scan_confirmed_secrets(spark, lookalikes) == [[]] * len(lookalikes)


def test_line_wrapped_key_span_excludes_following_word(spark):
    wrapped_key = (
        encode_der(0x30, encode_der(0x02, b"\1"), encode_der(0x04, bytes(53)))
        .hex("\n", -30)
        .upper()
    )
    (spans,) = scan_texts(spark, [f"{wrapped_key}\nadded later"])
    assert [span for span in spans if span[0] not in PLAIN_KINDS] == [
        ("ec_key", 0, 121)
    ]


def test_fully_decodes_nested_line_wrapped_base64(spark):
    def encode_nested_base64(data):
        for _ in range(28):
            data = base64.encodebytes(data).strip()
        return data.decode()

    assert scan_confirmed_secrets(
        spark, [encode_nested_base64(KEYS["ec_key"]), encode_nested_base64(PUBLIC_KEY)]
    ) == [[("ec_key", True)], []]


def test_encrypted_pem_requires_iv_and_length_to_match_cipher(spark):
    def make_encrypted_pem(cipher, iv_length, size):
        headers = f"\nProc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'AB' * iv_length}\n\n"
        return armoured(random.Random(3).randbytes(size)).replace("\n", headers, 1)

    valid_keys = [
        make_encrypted_pem("AES-128-CBC", 16, 608),
        make_encrypted_pem("DES-EDE3-CBC", 8, 616),
    ]
    invalid_keys = [
        make_encrypted_pem("AES-128-CBC", 16, 616),
        make_encrypted_pem("AES-128-CBC", 8, 608),
        make_encrypted_pem("NONE", 16, 608),
    ]
    assert (
        scan_confirmed_secrets(spark, valid_keys + invalid_keys)
        == [[("encrypted_key", True)]] * 2 + [[]] * 3
    )


def test_pgp_detection_requires_complete_secret_key():
    secret, public = (
        header + len(PGP_BODY).to_bytes(2) + PGP_BODY + PGP_USER
        for header in (b"\x95", b"\x99")
    )
    assert [
        detect_private_key_kind(data) for data in (secret, secret[:-1], public)
    ] == ["pgp_key", None, None]


def test_rejects_truncated_keys_and_trailing_bytes():
    for key in KEYS.values():
        assert {detect_private_key_kind(key[:end]) for end in range(len(key))} | {
            detect_private_key_kind(key + b"\0")
        } == {None}


def test_jwt_requires_json_claims_and_signature_length_matching_algorithm(spark):
    valid_tokens = [
        token({"alg": "HS256", "typ": "JWT"}, 32),
        token({"alg": "RS256"}, 256),
        token({"alg": "ES256"}, 64),
    ]
    invalid_tokens = [
        token({"alg": "HS256"}, 31),
        token({"alg": "none", "typ": "JWT"}, 0),
        token({"typ": "JWT"}, 32),
        token({"alg": ["HS256"]}, 32),
        token({"alg": "HS256"}, 32, claims=b"not JSON"),
    ]
    assert (
        scan_confirmed_secrets(spark, valid_tokens + invalid_tokens)
        == [[("signed_token", True)]] * 3 + [[]] * 5
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_sentence(1, 200_000)} {'eyJ' * 100_000} {'f' * 16}"
    rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "0" * 16)]
    result_df = scan_secrets(add_conflicting_columns(documents(spark, rows)))
    trailing_spans = [("hex", len(long_text) - 16, len(long_text))]
    assert [row.secrets for row in result_df.collect()] == [
        [],
        [],
        trailing_spans,
        trailing_spans,
        [("hex", 0, 16)],
    ]
    assert_conflicting_columns_unchanged(result_df)
    assert scan_secrets(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("word", ["été ", "summer "])
def test_span_offsets_are_correct_across_batch_slices(spark, word):
    prefixes = [word * (400_000 + doc_id) for doc_id in range(9)]
    texts = [
        prefix + "0123456789abcdef" * (doc_id % 2)
        for doc_id, prefix in enumerate(prefixes)
    ]
    rows = (
        scan_secrets(documents(spark, enumerate(texts)).coalesce(1))
        .select("doc_id", "secrets")
        .collect()
    )
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in rows} == {
        doc_id: [("hex", len(prefix), len(prefix) + 16)] * (doc_id % 2)
        for doc_id, prefix in enumerate(prefixes)
    }
