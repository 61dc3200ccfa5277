"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from corpusflow.functions.text import (
    ASCII_UPPER,
    ASCII_LOWER,
    alnum_tokens,
    label_list,
    lower_tokens,
    raw_tokens,
    strip_ws,
)
from corpusflow.functions.hashing import java_hash_bucket, java_string_hash

__all__ = [
    "ASCII_UPPER",
    "ASCII_LOWER",
    "alnum_tokens",
    "label_list",
    "lower_tokens",
    "raw_tokens",
    "strip_ws",
    "java_hash_bucket",
    "java_string_hash",
]
