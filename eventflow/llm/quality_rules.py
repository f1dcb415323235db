"""Quality rules on word statistics, and on how far a text's make-up is from what its language usually looks like.

Two histograms describe a text: its characters by class, and its words by the commonest words of the languages. The
Jensen-Shannon distance between a text's histogram and the whole language's is 0 for equal ones and 1 for disjoint ones.
Texts too short for a histogram are not judged by it, nor are those of a language with too little text to tell what is
usual. A text is compared with the language that it is said to be in, and only if it is far from that with all others, in
case the ``lang`` is wrong. All of it is plain DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.llm.storage import saved

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Character classes beside white space and small letters, by their members; what is left are other characters.
CLASSES = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "sentence marks": ".,;:?'\"()-",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
#: Common words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "der", "die", "und", "den", "das", "zu", "ist", "le", "la", "les", "des",
                "et", "une", "que", "el", "los", "las", "y", "por"]
#: Characters it takes to tell what is usual in a language, however large the corpus is.
LEAST_LANGUAGE_CHARACTERS = 20_000
#: Languages whose histograms lie in one row, so that a row has a bounded size.
BLOCK_LANGUAGES = 1_000
#: Distances from the nearest language's histogram up to which a text is kept, and the characters and words it takes to measure.
MOST_CLASS_DISTANCE, LEAST_CHARACTERS = 0.3, 200
MOST_WORD_DISTANCE, LEAST_WORDS = 0.75, 100


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Words that stand in windows of ``window`` words which occur twice or more, each word once.

    A window is one number: its place in the low bits and a hash above, so sorting brings equal windows together. Texts in
    which all windows differ are not sorted. A word is counted with the last recurring window that starts at or before it.
    """
    bits = F.length(F.bin(F.size(words)))
    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    numbers = F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long"))))

    def hashed(number: Column) -> Column:
        return F.call_function("shiftright", number, bits)

    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    def equal(x: Column, y: Column) -> Column:
        # in very long texts few bits are left for the hash, so the words decide
        a, b = x.bitwiseAND(low).cast("int"), y.bitwiseAND(low).cast("int")
        return reduce(Column.__and__, [F.get(words, a + k) == F.get(words, b + k) for k in range(window)], hashed(x) == hashed(y))

    def recurring(order: Column) -> Column:
        same = F.filter(order, lambda x, j: equal(x, F.get(order, j + 1)) | equal(x, F.get(order, j - 1)))
        return F.sort_array(F.transform(same, lambda x: x.bitwiseAND(low)))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, j: F.least(F.lit(window).cast("long"), F.coalesce(F.get(places, j + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    # transform over one element binds a costly array to a name, so that it is worked out once
    counted = F.transform(F.transform(F.array(numbers), recurring), covered)[0]
    return F.when(F.size(words) < window, 0).when(F.size(F.array_distinct(hashes)) == F.size(words) - window + 1, 0).otherwise(counted)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the word statistics, and the two histograms (``classes`` and ``common``) of every text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(F.ltrim(F.translate(x, SPACE[1:], " "))) > 0)
    # most characters are white space or small letters, so the other classes are counted in what these leave
    rows = docs.select("doc_id", "lang", text.alias("text")).withColumns({
        "words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), ""), "solid": F.translate("text", SPACE, "")})
    rows = rows.withColumn("rest", F.translate("solid", SMALL_LETTERS, ""))
    # with two spaces between words and one around, neighbours that are equal don't share a space
    common = F.array_join(F.filter("words", lambda w: w.isin(COMMON_WORDS)), "  ")
    rows = rows.withColumn("common", F.concat(F.lit(" "), common, F.lit(" ")))
    classes = [F.length("rest") - F.length(F.translate("rest", members, "")) for members in CLASSES.values()]
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length("solid").cast("long").alias("word_chars"),
        (F.length("rest") - F.length(F.translate("rest", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(F.length("text") - F.length("solid"), F.length("solid") - F.length("rest"), *classes,
                F.length("rest") - reduce(Column.__add__, classes)).cast("array<double>").alias("classes"),
        F.array(*[(F.length("common") - F.length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
                  for w in COMMON_WORDS]).cast("array<double>").alias("common"))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array(total), lambda t: F.transform(counts, lambda c: F.when(t > 0, c / t).otherwise(0.0)))[0]


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance between two histograms of shares: the root of the mean divergence from their average, in bits."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def usual_shares(rows: DataFrame) -> DataFrame:
    """The histograms of each language with enough text, over all its texts and as shares (``usual_classes``, ``usual_common``)."""
    def total(name: str, width: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(width)])

    sums = rows.groupBy(F.col("lang").alias("usual_lang")).agg(
        total("classes", len(CLASSES) + 3).alias("classes"), total("common", len(COMMON_WORDS)).alias("common"), F.sum("word_chars").alias("size"))
    return sums.where(F.col("size") >= LEAST_LANGUAGE_CHARACTERS).select(
        "usual_lang", "size", shares(F.col("classes")).alias("usual_classes"), shares(F.col("common")).alias("usual_common"))


def _least_distance(histogram: Column, others: Column) -> Column:
    return F.array_min(F.transform(others, lambda other: jensen_shannon(histogram, other)))


def distances(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """``rows`` with class_distance and word_distance to their own language or, where a text is too far from that, to the
    nearest language. Null where a text is too short to tell, or its language has too little text."""
    seen = F.aggregate("common", F.lit(0.0), lambda a, b: a + b)
    long_enough = {"classes": F.col("word_chars") >= LEAST_CHARACTERS, "common": (F.col("n_words") >= LEAST_WORDS) & (seen >= LEAST_WORDS / 10)}
    rows = rows.join(usual.drop("size"), F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    rows = saved(rows.select(F.monotonically_increasing_id().alias("row"), *[c for c in rows.columns if not c.startswith("usual_")], *[
        F.when(enough & F.col(f"usual_{x}").isNotNull(), jensen_shannon(shares(F.col(x)), F.col(f"usual_{x}"))).alias(f"own_{x}")
        for x, enough in long_enough.items()]), "own_distances")

    # the others in blocks, each with every text that is far from its own language
    blocks = max(1, -(-usual.count() // BLOCK_LANGUAGES))
    block = F.pmod(F.xxhash64("usual_lang"), F.lit(blocks))
    others = usual.groupBy(block.alias("block")).agg(*[F.collect_list(f"usual_{x}").alias(f"all_{x}") for x in long_enough])
    far = rows.where(~_near("own_classes", "own_common")).select("row", *long_enough)
    far = far.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    nearest = far.join(others, "block").groupBy("row").agg(*[
        F.min(_least_distance(shares(F.col(x)), F.col(f"all_{x}"))).alias(f"least_{x}") for x in long_enough])
    return rows.join(nearest, "row", "left").withColumns({
        name: F.when(F.col(f"own_{x}").isNotNull(), F.coalesce(f"least_{x}", f"own_{x}"))
        for name, x in (("class_distance", "classes"), ("word_distance", "common"))})


def _near(class_distance: str, word_distance: str) -> Column:
    return (F.coalesce(class_distance, F.lit(0.0)) <= MOST_CLASS_DISTANCE) & (F.coalesce(word_distance, F.lit(0.0)) <= MOST_WORD_DISTANCE)


def judge(docs: DataFrame) -> DataFrame:
    """The statistics of every row, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 50 words, or more than
    half of them in recurring windows of three), kept, class_distance and word_distance (see ``distances``). A wrong
    ``lang`` does no harm, however many languages there are. Null texts count as empty, and rows without ``lang`` as one
    more language.
    """
    rows = saved(measured(docs), "measured")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return distances(rows, saved(usual_shares(rows), "usual")).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & _near("class_distance", "word_distance")).alias("kept"), "class_distance", "word_distance")
