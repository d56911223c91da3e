"""Encrypt and decrypt customer contact details, so the table can be shared without exposing them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.protect import Cipher
from tillbook.runtime import repartition_if_needed
from tillbook.sources.files import FolderTable

log = logging.getLogger(__name__)

CONTACT_COLUMNS = {"address": "address_cipher", "phone_number": "phone_cipher"}
PROTECTED_CUSTOMER_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG, address_cipher=schemas.STRING, phone_cipher=schemas.STRING
)
UNDECRYPTABLE_VALUE_SCHEMA = schemas.build_schema(
    customer_id=schemas.LONG, column_name=schemas.STRING
)


def encrypt_contacts(customers: DataFrame, cipher: Cipher, location: str) -> DataFrame:
    """Write each customer's ID, encrypted address and encrypted phone, and return that table."""
    table = FolderTable(customers.sparkSession, location, PROTECTED_CUSTOMER_SCHEMA)
    contacts = repartition_if_needed(customers.select("customer_id", *CONTACT_COLUMNS))
    table.write(cipher.encrypt(contacts, CONTACT_COLUMNS))
    return table.read()


def decrypt_contacts(
    encrypted_df: DataFrame, cipher: Cipher, report_location: str
) -> DataFrame:
    """Add plaintext address and phone number columns to an encrypted customer table.

    Values that cannot be decrypted are returned as null and reported at ``report_location``.
    Plaintext values are not written anywhere.
    """
    decrypted_df = cipher.decrypt(repartition_if_needed(encrypted_df), CONTACT_COLUMNS)
    report = FolderTable(
        encrypted_df.sparkSession, report_location, UNDECRYPTABLE_VALUE_SCHEMA
    )
    report.write(
        decrypted_df.select(
            "customer_id", F.explode("undecryptable").alias("column_name")
        )
    )
    if failure_count := report.read().count():
        log.warning(
            "%d value(s) could not be decrypted; see %s.",
            failure_count,
            report_location,
        )
    return decrypted_df.drop("undecryptable")
