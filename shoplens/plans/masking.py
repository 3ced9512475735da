"""Copies of the shop tables for staging, without anybody's name or email."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.rows import distinct_by_key

#: Letters that stand for the sixteen hexadecimal digits in an invented name.
LETTERS = "abdefgiklmnoprtu"
NAME_LENGTH = 40


def invented_name(column: str, seed: str) -> Column:
    """Forty letters that depend on the seed, the column's name and the exact stored value.

    They are 160 bits of a keyed hash (HMAC with SHA-256), so different values get different
    names, and nobody can find or test a value without the seed. Null stays null.
    """
    key = hashlib.sha256(seed.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(f"{column}:".encode()), F.col(column).cast("binary"))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)
    return F.initcap(F.translate(F.substring(digest, 1, NAME_LENGTH), "0123456789abcdef", LETTERS))


def masked_customers(customers: DataFrame, seed: str) -> DataFrame:
    """One row per customer with invented names and email; ids, countries and dates stay.

    Equal stored values stay equal within a column, so reports on repeated names or emails
    give the same figures. The hash key is part of the query plan: who can read the session's
    event log can test guesses, so keep that log as private as the original table.
    """
    return distinct_by_key(customers, "customer_id").withColumns({
        "first_name": invented_name("first_name", seed),
        "last_name": invented_name("last_name", seed),
        "email": F.concat(F.lower(invented_name("email", seed)), F.lit("@example.com")),
    })
