"""A copy of the listing history that can be shared: no seller can be told from it.

The pseudonym of a phone is a hash keyed by a secret, so trying all phone numbers finds nobody. The
secret travels inside the function that tasks call: as a literal it would stand in query plans, which
Spark writes to its logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.functions.text import strip_whitespace

#: 0 or +84 and nine more digits, the first of them not 0, each behind at most one space, dot or hyphen.
PHONE = r"(?<![0-9])(?:0|\+84)[ .-]?[1-9](?:[ .-]?[0-9]){8}(?![0-9])"


def pseudonym(value: Column, secret: bytes) -> Column:
    """A hash of ``value`` that only who has the secret can compute; null stays null."""
    def keyed(value: str | None) -> str | None:
        return None if value is None else hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()

    def hashed(values: pd.Series) -> pd.Series:
        return values.map({v: keyed(v) for v in values.unique()})

    return F.pandas_udf(hashed, "string")(value)


def masked_phones(text: Column) -> Column:
    """``text`` with ``[phone]`` in place of every phone number."""
    return F.regexp_replace(text, PHONE, "[phone]")


def publishable_listings(flat: DataFrame, secret: bytes) -> DataFrame:
    """All rows of ``flat`` with ``seller_id`` in place of account_name and phone, and with the phone
    numbers in subject and body masked. White space in a phone does not count; with the same secret
    a phone keeps its id in later runs."""
    if len(secret) < 16:
        raise ValueError("the secret must have 16 bytes or more, or it can be guessed")
    changed = {"phone": pseudonym(strip_whitespace(F.col("phone")), secret).alias("seller_id"),
               "subject": masked_phones(F.col("subject")).alias("subject"), "body": masked_phones(F.col("body")).alias("body")}
    return flat.select(*[changed.get(c, F.col(c)) for c in flat.columns if c != "account_name"])
