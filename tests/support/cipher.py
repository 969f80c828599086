"""Zero-padded AES-ECB helpers that call ``javax.crypto`` directly, independently of Spark SQL functions."""

import base64

from pyspark.sql import SparkSession

# Both keys are dummy values for testing.
KEY = "test-key-0123456"
RETIRED_KEY = "test-key-retired"

_ENCRYPT, _DECRYPT = 1, 2


def _apply_cipher(mode: int, key: str, data: bytes) -> bytes:
    crypto = SparkSession.active()._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/ECB/NoPadding")
    cipher.init(mode, crypto.spec.SecretKeySpec(key.encode(), "AES"))
    return bytes(cipher.doFinal(data)) if data else b""


def encrypt(text: str, key: str = KEY) -> str:
    plaintext = text.encode()
    return base64.b64encode(
        _apply_cipher(_ENCRYPT, key, plaintext + bytes(-len(plaintext) % 16))
    ).decode()


def decode_ciphertext(encoded: str) -> bytes | None:
    try:
        ciphertext = base64.b64decode(encoded, validate=True)
    except ValueError:
        return None
    return None if len(ciphertext) % 16 else ciphertext


def decrypt(encoded: str | None, key: str) -> str | None:
    ciphertext = None if encoded is None else decode_ciphertext(encoded)
    try:
        return (
            None
            if ciphertext is None
            else _apply_cipher(_DECRYPT, key, ciphertext).rstrip(b"\0").decode()
        )
    except UnicodeDecodeError:
        return None
