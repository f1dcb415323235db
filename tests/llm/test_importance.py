"""Importance resampling against a plain version, on made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import Window, functions as F

from eventflow.llm import importance

SCHEMA = "doc_id long, text string, score long, bucket string"


def grams(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[str], percent: int) -> Counter:
    s, t = Counter(b for d in docs for b in grams(d[1])), Counter(b for x in target for b in grams(x))
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc, text, *_ in docs:
        found = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(found), weight, score, None, len(found) >= 20 * 3 - 3])
    drawn = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(drawn[:len(drawn) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_resampling_equals_the_plain_version(spark):
    words = "River stone CLOUD paper-window garden; Éclair naïve 中文 x1 letter morning".split()
    docs = [(i, " ".join(words[(i * j * 7 + j) % len(words)] for j in range(i % 60)), i, "x") for i in range(300)]
    docs += [(1000, None, None, None), (1001, "", 1, "y"), (1002, " .,;\n\t ", 1, "y"), (1003, "w" * 5000 + " and " + "é" * 300 + " end", 1, "z"),
             (1004, "one two three " * 60_000, 1, "z"), docs[59], docs[59], (None, docs[58][1], None, None)]
    target = ["garden letter morning river", None, "", "Cloud, paper window! garden letter", "x1"]
    made = importance.resample(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame([(x,) for x in target], "text string"), 30)
    assert Counter(map(tuple, made.collect())) == plain(docs, target, 30)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c " * 20, 1, "x")], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, docs).count() == 0
    row = importance.resample(docs, none, 100).first()
    assert (row.n_features, row["rank"]) == (177, 1)


def test_ranks_are_those_of_one_ordered_window(spark):
    """Made-up texts; many blocks, and equal scores through repeated rows."""
    docs = spark.range(4000).select((F.col("id") % 3500).alias("doc_id"), F.concat_ws(" ", *[
        F.concat(F.lit("w"), F.pmod(F.xxhash64(F.col("id") % 3500, F.lit(i)), F.lit(50))) for i in range(25)]).alias("text"))
    made = importance.resample(docs, docs.limit(1), 10)
    again = made.withColumn("want", F.row_number().over(Window.orderBy(F.desc("score"), "doc_id")))
    assert made.where("rank is not null").count() == 400
    assert again.where("not(rank <=> if(want <= 400, want, null))").join(
        made.groupBy("doc_id").count().where("count = 1"), "doc_id").count() == 0
