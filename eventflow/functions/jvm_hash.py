"""The JVM's 32-bit ``String.hashCode`` as a Spark SQL expression.

hash(s) = sum of u[i] * 31^(n-1-i) over the UTF-16 code units u of s (a character beyond U+FFFF counts as two
surrogate units), modulo 2^32, read as a signed 32-bit integer. The empty string hashes to 0 and 'hello' to
99162322. Spark's own ``hash()`` is Murmur3 and gives different values.

The expression stays inside the JVM: the string is encoded as UTF-16BE, cut into 4-hex-digit code units and
folded with ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

DEFAULT_NAME = "jvm_hash"

# The hash of the string expression {c}, as Spark SQL.
_EXPR = (
    "CAST((aggregate(regexp_extract_all(hex(encode({c}, 'UTF-16BE')), '([0-9A-F]{{4}})', 1), CAST(0 AS BIGINT), "
    "(acc, u) -> pmod(acc * 31 + CAST(conv(u, 16, 10) AS BIGINT), 4294967296)) + 2147483648) % 4294967296 "
    "- 2147483648 AS INT)"
)


def jvm_string_hash(col: str) -> Column:
    """Column expression hashing the string column ``col``; null stays null."""
    return F.expr(_EXPR.format(c=f"`{col}`"))


def register_jvm_hash(spark: SparkSession, name: str = DEFAULT_NAME) -> str:
    """Register the hash as a temporary SQL function ``name(s STRING) RETURNS INT``.

    It is then callable from SQL (``SELECT jvm_hash(value) FROM t``) and from the DataFrame API
    (``F.call_function(name, col)``).
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
        + _EXPR.format(c="s")
    )
    return name
