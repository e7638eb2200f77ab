"""The lake's keyring and its JSON file format."""

from __future__ import annotations

import base64
import json
import re
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from guarded_lake.errors import KeyringError

KEY_BYTES = 32


@dataclass(frozen=True)
class Keyring:
    """Encryption and tokenization keys. Only `current_id` is included in the repr.

    Attributes:
        current_id: id of the data key that encrypts new rows. Other data keys only decrypt older rows.
        data_keys: encryption keys, indexed by the key id stored with each row.
        token_key: key for generating join tokens. It isn't rotated with the data keys, so tables stay joinable.
        fernet_keys: keys for decrypting tables that contain Fernet tokens, newest first.
    """

    current_id: str | None = None
    data_keys: Mapping[str, bytes] = field(default_factory=dict, repr=False)
    token_key: bytes | None = field(default=None, repr=False)
    fernet_keys: tuple[bytes, ...] = field(default=(), repr=False)

    def __post_init__(self) -> None:
        encryption_keys = [*self.data_keys.values(), *self.fernet_keys]
        if any(len(key) != KEY_BYTES for key in encryption_keys):
            raise KeyringError(f"encryption keys must be {KEY_BYTES} bytes long")
        if not all(re.fullmatch(r"[\w-]+", key_id) for key_id in self.data_keys):
            raise KeyringError("key ids may hold only letters, digits, '_' and '-'")
        if self.current_id is not None and self.current_id not in self.data_keys:
            raise KeyringError("the current key id names no data key")
        if self.token_key in encryption_keys:
            raise KeyringError("the token key must differ from every encryption key")

    @classmethod
    def generate(cls, key_id: str = "k1") -> Keyring:
        """Generate a keyring with one random data key and a random token key."""
        return cls(token_key=secrets.token_bytes(KEY_BYTES)).with_new_key(key_id)

    def with_new_key(self, key_id: str) -> Keyring:
        """Return a copy with a new random data key added and set as the current key."""
        if key_id in self.data_keys:
            raise KeyringError(f"key id {key_id!r} is taken")
        data_keys = {**self.data_keys, key_id: secrets.token_bytes(KEY_BYTES)}
        return replace(self, current_id=key_id, data_keys=data_keys)

    def token_only(self) -> Keyring:
        """Return a keyring that can generate join tokens but not decrypt, for mart and patient erasure jobs."""
        return Keyring(token_key=self.token_key)

    def current_only(self) -> Keyring:
        """Return a copy without the retired data keys and Fernet keys."""
        data_keys = {
            key_id: key
            for key_id, key in self.data_keys.items()
            if key_id == self.current_id
        }
        return replace(self, data_keys=data_keys, fernet_keys=())

    def to_json(self) -> str:
        """Serialize to the JSON key file format. Keys use URL-safe base64, the standard Fernet key encoding."""
        document = {
            "current_id": self.current_id,
            "data_keys": {
                key_id: _encode_key(key) for key_id, key in self.data_keys.items()
            },
            "token_key": _encode_key(self.token_key) if self.token_key else None,
            "fernet_keys": [_encode_key(key) for key in self.fernet_keys],
        }
        return json.dumps(document, indent=2)

    @classmethod
    def from_json(cls, text: str) -> Keyring:
        decode = base64.urlsafe_b64decode
        try:
            document = json.loads(text)
            return cls(
                current_id=document.get("current_id"),
                data_keys={
                    key_id: decode(key)
                    for key_id, key in document.get("data_keys", {}).items()
                },
                token_key=(
                    decode(document["token_key"]) if document.get("token_key") else None
                ),
                fernet_keys=tuple(
                    decode(key) for key in document.get("fernet_keys", ())
                ),
            )
        except (ValueError, TypeError, AttributeError):
            # Suppress the original exception, which could leak the key file contents into tracebacks.
            raise KeyringError("the key file is malformed") from None


def _encode_key(key: bytes) -> str:
    return base64.urlsafe_b64encode(key).decode()
