"""Seeded synthetic call and request logs, generated in parallel from ``spark.range``.

Every field is a pure function of (row id, seed, field), built from ``xxhash64``, so a table is reproducible
for given parameters, any slice can be regenerated independently, and generation scales with the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CALL_TYPES = ["success", "busy", "fail", "barring"]


def _draw(seed: int, field: str, modulus: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(modulus))


def generate_calls(spark: SparkSession, n: int, seed: int = 0, start_ms: int = 1_577_080_000_000,
                   stations: int = 10, jitter_before_ms: int = 6_000_000, jitter_after_ms: int = 1_000_000,
                   partitions: int | None = None) -> DataFrame:
    """``n`` synthetic calls with seq 0..n-1: station ``station_<d>``, numbers ``1860000dddd`` and
    ``1890000dddd``, one of four call types, duration 0-19 s, call time in
    ``[start_ms - jitter_before_ms, start_ms + jitter_after_ms)``."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    span = jitter_before_ms + jitter_after_ms
    return ids.select(
        F.col("id").alias("seq"),
        F.concat(F.lit("station_"), _draw(seed, "sid", stations).cast("string")).alias("sid"),
        F.concat(F.lit("1860000"), F.lpad(_draw(seed, "out", 10000).cast("string"), 4, "0")).alias("call_out"),
        F.concat(F.lit("1890000"), F.lpad(_draw(seed, "in", 10000).cast("string"), 4, "0")).alias("call_in"),
        F.element_at(F.array(*[F.lit(t) for t in CALL_TYPES]),
                     (_draw(seed, "type", len(CALL_TYPES)) + 1).cast("int")).alias("call_type"),
        (F.lit(start_ms - jitter_before_ms) + _draw(seed, "time", span)).alias("call_time"),
        _draw(seed, "duration", 20).alias("duration"),
    )


DEFAULT_CALLERS = [("192.168.10.11", "svc-order"), ("192.168.10.12", "svc-user"),
                   ("192.168.10.13", "svc-pay"), ("192.168.10.14", "svc-report")]
DEFAULT_APIS = [("/api/order/list", "page=1"), ("/api/user/info", "uid=1"),
                ("/api/pay/submit", "amount=1"), ("/api/report/daily", "day=1")]


def generate_requests(spark: SparkSession, n: int, seed: int = 0, start_ms: int = 1_617_826_000_000,
                      rate: int = 100, callers: list[tuple[str, str]] | None = None,
                      apis: list[tuple[str, str]] | None = None, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic requests with seq 0..n-1 at ``rate`` per second: one (ip, visitor) pair and one
    (api, param) pair per row, a random UUID message, latency the sum of two draws from 0-1599 ms."""
    callers = callers or DEFAULT_CALLERS
    apis = apis or DEFAULT_APIS
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    ci = (_draw(seed, "caller", len(callers)) + 1).cast("int")
    ai = (_draw(seed, "api", len(apis)) + 1).cast("int")
    ip_arr = F.array(*[F.lit(ip) for ip, _ in callers])
    vis_arr = F.array(*[F.lit(v) for _, v in callers])
    api_arr = F.array(*[F.lit(a) for a, _ in apis])
    par_arr = F.array(*[F.lit(p) for _, p in apis])
    h = F.md5(F.concat_ws(":", F.lit("msg"), F.lit(seed).cast("string"), F.col("id").cast("string")))
    # UUID version 4 layout from the digest: 8-4-4-4-12 hex digits, version nibble 4, variant 8-b
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))
    return ids.select(
        F.col("id").alias("seq"),
        F.element_at(vis_arr, ci).alias("visitor"),
        F.element_at(ip_arr, ci).alias("ip"),
        F.element_at(api_arr, ai).alias("api"),
        F.element_at(par_arr, ai).alias("param"),
        uuid.alias("message"),
        (F.lit(start_ms) + F.floor(F.col("id") / rate) * 1000 + _draw(seed, "ms", 1000)).cast("long")
        .alias("request_time"),
        (_draw(seed, "cost_a", 1600) + _draw(seed, "cost_b", 1600)).cast("int").alias("cost_time"),
    )
