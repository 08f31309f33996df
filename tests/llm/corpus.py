"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql.types import StructType

from ridemill.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Null, empty and whitespace-only texts, a null id, a duplicate row, and an id shared by two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (None, "a row without an id"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "one text of this id"),
    (5, "Another TEXT, É ß 漢字 🙂 é \x00   under it"),
]

_SYLLABLES = "ba be bo da de du ka ki ko la le li ma me mo na ne ni ra re ro sa se so tä té".split()


def generate_text(seed, n_words):
    """Generate a deterministic, seed-specific sequence of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text, positions, replacement="zzz"):
    return " ".join(
        replacement if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows, *extra_columns):
    """Create a DataFrame of ids and texts, with extra columns to test for name collisions."""
    extra_exprs = (f"'mine' AS {name}" for name in extra_columns)
    df = create_local_df(spark, rows, StructType.fromDDL(DOCUMENT_SCHEMA))
    return df.coalesce(3).selectExpr("*", *extra_exprs)
