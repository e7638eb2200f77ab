"""HMAC and authenticated encryption expressions. Keys are passed as columns so they can be kept out of query plans."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    base64,
    coalesce,
    concat,
    expr,
    lit,
    octet_length,
    replace,
    sha2,
    substring,
    translate,
    try_aes_decrypt,
    unbase64,
    unhex,
    when,
)

_SHA256_BLOCK_BYTES = 64

# Fernet token layout (URL-safe base64): version 0x80, 8-byte timestamp, IV, AES-128-CBC ciphertext, HMAC-SHA256.
_FERNET_TOKEN_PATTERN = r"\Ag[A-P][A-Za-z0-9_-]{96,}+={0,2}\z"
_FERNET_HEADER_BYTES = 9
_FERNET_MAC_BYTES = 32
FERNET_PREFIX = "gAAAA"


class MacKey(NamedTuple):
    """An HMAC key represented by its inner and outer padded blocks."""

    inner: Column
    outer: Column


class FernetKey(NamedTuple):
    signing: MacKey
    encryption: Column


def compute_hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded blocks of an HMAC-SHA256 key (RFC 2104)."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in padded_key), bytes(
        byte ^ 0x5C for byte in padded_key
    )


def sha256(*parts: Column) -> Column:
    """Return the SHA-256 digest of the concatenated binary columns, as bytes."""
    return unhex(sha2(concat(*parts), 256))


def hmac_sha256(message: Column, key: MacKey) -> Column:
    """Return the HMAC-SHA256 of a binary or UTF-8 string column, as lowercase hex."""
    return sha2(concat(key.outer, sha256(key.inner, message.cast("binary"))), 256)


def encrypt(value: Column, key: Column, aad: str) -> Column:
    """Encrypt the value as a string using AES-GCM with a fresh nonce. Decryption requires the same `aad`."""
    return aes_encrypt(value.cast("string").cast("binary"), key, aad=lit(aad))


def decrypt(
    ciphertext: Column, key: Column, aad: Column | str, strict: bool = False
) -> Column:
    """Decrypt AES-GCM ciphertext to a string. Tampered ciphertext returns null, or fails the job if `strict`."""
    decrypt_fn = aes_decrypt if strict else try_aes_decrypt
    return decrypt_fn(ciphertext, key, aad=lit(aad)).cast("string")


def build_fernet_body(value: Column, key: FernetKey) -> Column:
    """Build the unsigned body of a Fernet token. The IV is random, so it must be evaluated only once per cell."""
    header = expr(
        "unhex(concat('80', lpad(hex(unix_seconds(current_timestamp())), 16, '0')))"
    )
    plaintext = value.cast("string").cast("binary")
    return concat(
        header, aes_encrypt(plaintext, key.encryption, lit("CBC"), lit("PKCS"))
    )


def sign_fernet_body(body: Column, key: FernetKey) -> Column:
    """Sign the output of `build_fernet_body` and encode it as a Fernet token.

    Spark's base64 uses the standard alphabet and wraps long lines, so it is converted to unwrapped URL-safe base64.
    """
    return translate(
        base64(concat(body, unhex(hmac_sha256(body, key.signing)))), "+/\r\n", "-_"
    )


def decode_fernet_token(text: Column) -> Column:
    """Decode a Fernet token to bytes, or return null if it is malformed."""
    standard_base64 = replace(replace(text, lit("-"), lit("+")), lit("_"), lit("/"))
    return when(
        text.rlike(_FERNET_TOKEN_PATTERN) & (octet_length(text) % 4 == 0),
        unbase64(standard_base64),
    )


def select_by_signing_key(
    token: Column, keys: Sequence[FernetKey], choices: Sequence[Column]
) -> Column:
    """Return the entry in `choices` for the first key that authenticates the decoded token, or null if none does."""
    body = substring(token, 1, octet_length(token) - _FERNET_MAC_BYTES)
    signature = substring(token, -_FERNET_MAC_BYTES, _FERNET_MAC_BYTES)
    matches = [unhex(hmac_sha256(body, key.signing)) == signature for key in keys]
    return coalesce(
        *[when(match, choice) for match, choice in zip(matches, choices, strict=True)]
    )


def fernet_decrypt(token: Column, keys: Sequence[FernetKey]) -> Column:
    """Decrypt a decoded Fernet token to a string, or return null if no key authenticates it."""
    key = select_by_signing_key(token, keys, [key.encryption for key in keys])
    payload_length = octet_length(token) - (_FERNET_HEADER_BYTES + _FERNET_MAC_BYTES)
    iv_and_ciphertext = substring(token, _FERNET_HEADER_BYTES + 1, payload_length)
    return try_aes_decrypt(iv_and_ciphertext, key, lit("CBC"), lit("PKCS")).cast(
        "string"
    )
