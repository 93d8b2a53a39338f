"""Line-first cleaning of documents: drop failing lines, then documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A document is rejected if failing lines hold more than this share of its characters.
MAX_LOST_SHARE = 0.5
# A line fails the punctuation rule if marks that prose rarely holds come with more than this share of its words.
MAX_MARK_SHARE = 0.3
MARKS = r"[#*$%&<>{}~^=\\]+|!{2,}|\?{2,}"
# A line is navigation if separators make up more than this share of its words.
MAX_SEPARATOR_SHARE = 0.2
SEPARATORS = r"(?<!\S)(?:[|/•·»›→]|>+|::)(?!\S)"
# A line is boilerplate if it has a phrase of notices or page furniture for every so many words; prose may name one.
WORDS_A_PHRASE = 25
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "uses cookies", "we use cookies", "privacy policy",
    "terms of use", "terms of service", "enable javascript", "click here", "read more", "share this",
    "sign up for our newsletter", "subscribe to our", "skip to content", "back to top", "lorem ipsum",
)
PHRASE = "(?i)" + "|".join(BOILERPLATE)


def line_passes(line: Column) -> Column:
    """Whether a line holds prose: by its marks, its separators and its phrases.  Lines without a word pass."""
    words = F.regexp_count(line, F.lit(WORD))
    return ((F.regexp_count(line, F.lit(MARKS)) <= words * MAX_MARK_SHARE)
            & (F.regexp_count(line, F.lit(SEPARATORS)) <= words * MAX_SEPARATOR_SHARE)
            & (~line.rlike(PHRASE) | (F.regexp_count(line, F.lit(PHRASE)) * WORDS_A_PHRASE < words)))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` to rows with ``words``: words in windows of five found twice or more.

    Windows are compared by a 64-bit hash.  Only documents with a repeated
    window sort theirs; the words that repeated windows cover are then the sum
    of each window's distance to the next repeated one, five at most.
    """
    last = F.size("words") - WINDOW_WORDS
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *(F.get("words", i + k) for k in range(WINDOW_WORDS)))))
    windows = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeated = F.size("hashes") > F.size(F.array_distinct("hashes"))
    at = lambda j: F.get("windows", j)["h"]
    starts = F.filter("windows", lambda w, j: (w["h"] == at(j + 1)) | ((j > 0) & (w["h"] == at(F.greatest(j - 1, F.lit(0))))))
    covered = F.transform("starts", lambda s, j: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW_WORDS))))
    return (docs.withColumn("hashes", hashes)
            .withColumn("windows", F.when(repeated, F.sort_array(windows)))
            .withColumn("starts", F.sort_array(F.transform(starts, lambda w: w["i"])))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
            .drop("hashes", "windows", "starts"))


def assess(docs: DataFrame) -> DataFrame:
    """Measure every document and judge it by its lines.

    Returns ``doc`` (the row as given) and ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``clean_text`` (the lines that pass), ``lost_share`` and ``kept``.  A null
    text counts as empty; texts under ten words fail.  Every row is judged on
    its own, so repeated rows get equal results.
    """
    text = F.coalesce("doc.text", F.lit(""))
    has_word = lambda line: line.rlike(WORD)
    measured = (docs.select(F.struct("*").alias("doc"))
                .withColumn("words", F.array_remove(F.split(text, SPACE), ""))
                .withColumn("n_words", F.size("words").cast("long"))
                .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long")))
    lines = (repeated_words(measured).drop("words")
             .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("long"))
             .withColumn("lines", F.split(text, "\n"))
             .withColumn("worded", F.filter("lines", has_word))
             .withColumn("n_dup_lines", (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long"))
             .withColumn("clean_text", F.array_join(F.filter("lines", line_passes), "\n"))
             .drop("lines", "worded"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (lines.withColumn("base_failed", failed)
            .withColumn("lost_share", 1 - F.length("clean_text") / F.greatest(F.length(text), F.lit(1)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MAX_LOST_SHARE)))


def clean(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass, reduced to their passing lines; ``n_chars`` follows the text.

    Rejected rows go by exploding an absent array: the optimizer would move a
    filter below the measures, with a copy of every expression it rests on.
    """
    passed = assess(docs).select("doc", F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("clean_text"))
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return passed.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
