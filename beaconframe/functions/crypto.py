"""Decryption of partner IDs, which are zero-padded UTF-8, encrypted with AES-ECB and encoded as standard base64."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from beaconframe.runtime import create_local_df

AES_KEY_BYTES = (16, 24, 32)
AES_BLOCK_BYTES = 16
_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*={0,2}\z"


def decode_ciphertext(encoded: Column) -> Column:
    """Decode standard base64 to bytes, returning null if it is malformed or not aligned to the AES block size."""
    padding = encoded.endswith("=").cast("int") + encoded.endswith("==").cast("int")
    length = F.octet_length(encoded)
    is_block_aligned = (length % 4 == 0) & (
        (length / 4 * 3 - padding) % AES_BLOCK_BYTES == 0
    )
    return F.when(
        is_block_aligned & encoded.rlike(_BASE64_PATTERN), F.unbase64(encoded)
    )


class PartnerKey:
    """The decryption key for partner IDs, validated on construction so that a job fails before writing.

    The key is passed to executors through a scalar subquery, because a literal would leak into
    ``explain()`` output and event logs.
    """

    def __init__(self, spark: SparkSession, text: str):
        key_bytes = text.encode("utf-8")
        if len(key_bytes) not in AES_KEY_BYTES:
            raise ValueError(
                f"the key must be 16, 24 or 32 bytes long, not {len(key_bytes)}"
            )
        key_df = create_local_df(spark, [(key_bytes,)], "secret binary")
        self._secret = key_df.scalar()
        self._padding_block = key_df.select(
            F.expr("aes_encrypt(X'', secret, 'ECB', 'PKCS')")
        ).scalar()

    def decrypt(self, encoded: Column) -> Column:
        """Decrypt ``encoded``, returning null if it is malformed or the plaintext is not valid UTF-8.

        Spark supports ECB only with PKCS padding. ECB blocks are independent, so appending one
        encrypted block of pure padding makes any ciphertext valid without changing its plaintext.
        """
        padded = F.concat(decode_ciphertext(encoded), self._padding_block)
        plaintext = F.aes_decrypt(
            padded, self._secret, F.lit("ECB"), F.lit("PKCS")
        ).cast("string")
        return F.rtrim(F.try_validate_utf8(plaintext), F.lit("\0"))
