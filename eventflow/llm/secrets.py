"""Secrets in texts, found once for each content and rule version.

Every version of a text is addressed by its content. A ledger table remembers which contents were scanned under which
rule version and what was found. A run scans only contents that are new for the current version, adds them to the ledger,
and joins the findings to all rows that hold the content. All of it is plain DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.session import scratch_dir

#: Change this whenever a rule changes: contents are then scanned anew.
RULE_VERSION = "1"
#: Matches whose spans are put together at a time: an array is copied whenever it grows, so long ones grow by blocks.
BLOCK = 500


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches of ``pattern`` are taken from the left without overlap, and stay if ``group`` of them has
    ``least`` characters. ``hint`` is a cheaper pattern that every text with a match contains."""

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         r"(?i:passw|secret|token|api_?key)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", "[0-9a-f]{32}"),
]
#: Kinds beyond the usual three: private key blocks, and tokens with the issuer's prefix.
MORE_RULES = [
    Rule("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("issued", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})", "gh[pousr]_|xox[abprs]-"),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as an array of structs: start, order, kind, end (code points, end exclusive).

    A text is its matches and what lies between them in turn, so match i starts after the first i matches and the first
    i + 1 pieces between.
    """
    pieces = F.transform(F.split(text, rule.pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    steps = F.arrays_zip(pieces.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(kept, F.length).alias("kept"))
    empty = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["kept"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(
            state["spans"]).alias("spans"))

    def put_together(steps: Column) -> Column:
        def add_block(state: Column, first: Column) -> Column:
            block = F.aggregate(F.slice(steps, first, BLOCK), F.struct(state["at"].alias("at"), empty.alias("spans")), step)
            return _with(block, lambda b: F.struct(b["at"].alias("at"), F.concat(state["spans"], F.array(b["spans"])).alias("spans")))

        none = F.array().cast("array<array<struct<start:int,rule:int,kind:string,end:int>>>")
        return F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("spans")),
                           add_block, lambda s: F.flatten(s["spans"]))

    scanned = _with(steps, put_together)
    return F.when(text.rlike(rule.hint), scanned).otherwise(empty)


def scan(contents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``content`` and its ``spans`` by start, then by the order of the rules; ``contents`` has content and text."""
    found = F.array_sort(F.concat(*[spans(F.col("text"), rule, i) for i, rule in enumerate(rules)]))
    return contents.select("content", found.alias("spans"))


def content_address(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_versions(versions: DataFrame, ledger: str | None = None, rules: list[Rule] | None = None,
                  rule_version: str = RULE_VERSION) -> DataFrame:
    """All columns of ``versions`` but text, and the ``spans`` of secrets in each row's text.

    ``ledger`` is the folder of the ledger table, which is made if missing and grows by the contents that were not yet
    scanned under ``rule_version``; without one, a new ledger in the shared folder serves this run. Runs on one ledger must
    follow one another: two at a time would scan the same contents twice, which does no harm to the findings.
    """
    spark = versions.sparkSession
    ledger = ledger or scratch_dir(spark, "secret-ledger")
    schema = "content binary, rule_version string, spans array<struct<start:int,rule:int,kind:string,end:int>>"
    known = spark.createDataFrame([], schema) if not _exists(spark, ledger) else spark.read.schema(schema).parquet(ledger)
    known = known.where(F.col("rule_version") == rule_version)
    addressed = versions.withColumn("content", content_address(F.col("text")))
    unseen = addressed.select("content", F.coalesce("text", F.lit("")).alias("text")).join(known, "content", "left_anti")
    scan(unseen.groupBy("content").agg(F.first("text").alias("text")), rules or [*RULES, *MORE_RULES]).select(
        "content", F.lit(rule_version).alias("rule_version"), "spans").write.mode("append").parquet(ledger)
    found = spark.read.schema(schema).parquet(ledger).where(F.col("rule_version") == rule_version)
    found = found.where(F.size("spans") > 0).select("content", "spans").dropDuplicates(["content"])
    return addressed.drop("text").join(found, "content", "left").drop("content").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")))


def _exists(spark, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def joined(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
