"""Encrypt and decrypt table columns with Spark's built-in AES."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.frames import compute_once

# Key derivation that existing ciphertexts depend on: PBKDF2 digest, iterations and key length.
KEY_DIGEST = "sha1"
KEY_ITERATIONS = 1_000
KEY_BYTES = 32
IV_BYTES = 16


@dataclass(frozen=True)
class Cipher:
    """AES-256 cipher with a passphrase-derived key. Ciphertexts are single-line Base64.

    ``CBC`` requires a fixed ``iv``, which is not stored. Encryption is then deterministic, which
    keeps values joinable but reveals which are equal. ``GCM`` takes no ``iv``: it stores a random
    IV with each value and detects tampering. Prefer GCM, with far more ``iterations``, unless
    compatibility with the legacy format is required.
    """

    passphrase: str = field(repr=False)
    salt: str = field(repr=False)
    iv: str | None = field(default=None, repr=False)
    mode: str = "CBC"
    iterations: int = KEY_ITERATIONS

    def __post_init__(self) -> None:
        if self.mode not in ("CBC", "GCM"):
            raise ValueError(f"The cipher mode must be CBC or GCM, not {self.mode}.")
        required = (
            ("passphrase", "salt", "iv")
            if self.mode == "CBC"
            else ("passphrase", "salt")
        )
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"Missing cipher settings: {', '.join(missing)}.")
        if self.mode == "GCM" and self.iv:
            raise ValueError("GCM must not be used with a fixed iv.")
        if self.iv and len(self.iv.encode()) != IV_BYTES:
            raise ValueError(f"The iv must be {IV_BYTES} bytes long.")

    def encrypt(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Replace each plaintext column with its mapped ciphertext column, preserving nulls."""
        key = self._key(df.sparkSession)
        iv = self._fixed_iv

        def encrypt_column(name: str) -> Column:
            encrypted = F.aes_encrypt(name, key, F.lit(self.mode), iv=F.lit(iv))
            # Spark prepends the fixed IV and line-wraps Base64; strip both to match the format.
            return F.replace(
                F.base64(F.substr(encrypted, F.lit(len(iv) + 1))), F.lit("\r\n")
            )

        passthrough = [name for name in df.columns if name not in columns]
        return df.select(
            *passthrough,
            *[
                encrypt_column(plain_name).alias(name)
                for plain_name, name in columns.items()
            ],
        )

    def decrypt(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Add each plaintext column by decrypting its mapped ciphertext column.

        A value that cannot be decrypted becomes null, and its column is listed in the row's
        ``undecryptable`` array.
        """
        key = self._key(df.sparkSession)

        def decrypt_column(name: str) -> Column:
            decoded = F.nullif(F.try_to_binary(name, F.lit("base64")), F.lit(b""))
            encrypted = F.concat(F.lit(self._fixed_iv), decoded)
            return F.try_validate_utf8(
                F.try_aes_decrypt(encrypted, key, F.lit(self.mode))
            )

        failures = [
            F.when(F.col(plain_name).isNull() & F.col(name).isNotNull(), name)
            for plain_name, name in columns.items()
        ]
        decrypted = compute_once(
            df,
            **{
                plain_name: decrypt_column(name) for plain_name, name in columns.items()
            },
        )
        return decrypted.withColumn(
            "undecryptable", F.array_compact(F.array(*failures))
        )

    @property
    def _fixed_iv(self) -> bytes:
        return (self.iv or "").encode()

    def _key(self, spark: SparkSession) -> Column:
        """Return the key as a scalar subquery. A literal would leak into plans and event logs."""
        key = hashlib.pbkdf2_hmac(
            KEY_DIGEST,
            self.passphrase.encode(),
            self.salt.encode(),
            self.iterations,
            KEY_BYTES,
        )
        return spark.createDataFrame(pa.table({"key": [key]})).scalar()
