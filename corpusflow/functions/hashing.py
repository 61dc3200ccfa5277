"""Feature hashing with Java's String.hashCode, as a built-in expression.

h = sum(code(c_i) * 31^(n-1-i)) modulo 2^32, read as a signed 32-bit integer, with codes the
string's UTF-16 units; the bucket is the non-negative remainder of h modulo the bucket count.
That is exactly the JVM's own ``String.hashCode``, which Spark's ``reflect`` calls through the
static ``java.util.Objects.hashCode`` -- one JVM call per token instead of per-character lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(token: Column) -> Column:
    """Java ``String.hashCode`` of a string column, as an int (null stays null)."""
    return F.when(token.isNotNull(), F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), token).cast("int"))


def java_hash_bucket(token: Column, num_buckets: int) -> Column:
    """Non-negative bucket of a token's Java hash."""
    return F.pmod(java_string_hash(token), F.lit(num_buckets)).cast("int")
