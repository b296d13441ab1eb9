"""Resumable SHA-256 hashing, with state that can be passed between tasks.

`hashlib` doesn't expose digest state, so this module calls the underlying OpenSSL functions.
If they are unavailable, it falls back to `hashlib` and the digest can't be resumed.
"""

import ctypes
import hashlib
from functools import cache
from importlib import import_module

# The size of `SHA256_CTX` in openssl/sha.h, which holds only integers and no pointers.
_STATE_BYTES = 112
_DIGEST_BYTES = 32


class Sha256:
    """A SHA-256 digest, optionally resumed from a saved `state`."""

    def __init__(self, state: bytes | None = None):
        self._library = _openssl()
        self._plain = hashlib.sha256()
        self._state = ctypes.create_string_buffer(state or b"", _STATE_BYTES)
        if state and not self._library:
            raise OSError(
                "this Python can't go on with a checksum that another one began"
            )
        if self._library and not state:
            self._library.SHA256_Init(self._state)

    def update(self, chunk: bytes) -> None:
        if self._library:
            self._library.SHA256_Update(self._state, chunk, len(chunk))
        else:
            self._plain.update(chunk)

    def state(self) -> bytes | None:
        """Return the state needed to resume in another task, or None if resuming is unsupported."""
        return self._state.raw if self._library else None

    def hexdigest(self) -> str:
        if not self._library:
            return self._plain.hexdigest()
        digest = ctypes.create_string_buffer(_DIGEST_BYTES)
        self._library.SHA256_Final(digest, ctypes.create_string_buffer(self._state.raw))
        return digest.raw.hex()


@cache
def _openssl() -> ctypes.CDLL | None:
    try:
        library = ctypes.CDLL(import_module("_hashlib").__file__)
        library.SHA256_Init.argtypes = [ctypes.c_char_p]
        library.SHA256_Update.argtypes = [
            ctypes.c_char_p,
            ctypes.c_char_p,
            ctypes.c_size_t,
        ]
        library.SHA256_Final.argtypes = [ctypes.c_char_p, ctypes.c_char_p]
    except (AttributeError, ImportError, OSError):
        return None
    return library
