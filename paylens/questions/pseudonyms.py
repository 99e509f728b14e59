"""The semantic view with pseudonyms in place of professionals' ids.

A pseudonym is the HMAC-SHA256 of the id under a secret.  Ids are short numbers
from a public register, so a plain hash could be undone by hashing them all;
without the secret nobody can compute or check a pseudonym.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonymised(view: DataFrame, secret: bytes | None = None, id_column: str = "professionnel_id") -> DataFrame:
    """``view`` with column ``pseudonym`` in place of ``id_column``; equal ids get equal pseudonyms.

    With the same secret they are the same in every run.  Without one, a secret
    is drawn and forgotten, so the release cannot be linked to any other.  A
    NULL id gets the pseudonym of the NUL character.

    The secret reaches executors as a row of a one-row table.  It is in no
    expression, so neither plans nor event logs show it.
    """
    secret = secrets.token_bytes(BLOCK) if secret is None else secret
    if not secret:
        raise ValueError("the secret is empty")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    schema = T.StructType([T.StructField("_inner", T.BinaryType()), T.StructField("_outer", T.BinaryType())])
    rows = view.sparkSession.sparkContext.parallelize([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], 1)
    pads = view.sparkSession.createDataFrame(rows, schema)
    name = F.coalesce(F.col(id_column), F.lit("\0")).cast("binary")
    inner = F.unhex(F.sha2(F.concat("_inner", name), 256))
    pseudonym = F.sha2(F.concat("_outer", inner), 256)
    return view.crossJoin(F.broadcast(pads)).select(pseudonym.alias("pseudonym"), *[c for c in view.columns if c != id_column])
