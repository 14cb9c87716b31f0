"""Quality rules: repetition counts, then a likelihood ratio of hashed n-grams.

Words and pairs of words are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted, one over documents labelled as good
and one over the whole corpus; a document's score is the mean log ratio of the
two over its n-grams, as in importance resampling, but every document is held
against one threshold instead of being drawn at random.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.columns import let, unpacked

N_BUCKETS = 10_000
#: Mean log ratio (in nats) from which a document is kept.  0 is the corpus average; ordinary
#: prose lies within 0.1 of it, text full of symbols or markup remains near -1.
THRESHOLD = -0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Trusted documents that the target is counted from, at most; their ids (8 bytes each) are broadcast.
MAX_TRUSTED = 100_000
#: Runs of letters, marks, digits and underscores, and runs of other visible signs.
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"


def words_of(text: Column) -> Column:
    """The runs of characters other than space and U+0009 to U+000D; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))


def windows_of(words: Column) -> Column:
    """A hash for each run of five words, in order."""

    def runs(hashes: Column) -> Column:
        last = F.slice(hashes, WINDOW, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return F.transform(last, lambda h, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW - 1)], h))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, the first included.

    Equal windows meet by sorting, and each repeated one adds the words up to
    the start of the next, five at most.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(found: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before, after = F.when(i > 0, F.get(found, i - 1)), F.get(found, i + 1)
            return F.coalesce(before["hash"] == x["hash"], F.lit(False)) | F.coalesce(after["hash"] == x["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(found, twice), lambda x: x["at"]))

    labelled = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    count = let(let(labelled, repeated), covered)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(count)


def ngram_buckets(text: Column, n_buckets: int = N_BUCKETS) -> Column:
    """The buckets of a text's lower-cased tokens and of its pairs of neighbouring tokens."""

    def buckets(hashes: Column) -> Column:
        singles = F.transform(hashes, lambda h: F.pmod(h, F.lit(n_buckets)).cast("int"))
        pairs = F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(n_buckets)).cast("int"))
        return F.concat(singles, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))

    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    return let(F.transform(tokens, lambda t: F.xxhash64(t)), buckets)


def trusted_sample(trusted: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """The distinct ids in the only column of ``trusted``, or about ``most`` of them, chosen by hash."""
    ids = trusted.select(trusted[trusted.columns[0]].alias("id")).where("id is not null").distinct()
    share = min(1.0, most / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))


def bucket_weights(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", n_buckets: int = N_BUCKETS) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all.

    ``trusted`` has the trusted documents' ids in its only column; of these a
    sample of bounded size is used, so it can be broadcast.  The corpus counts
    cover every document.  What reaches the driver is two counts for each bucket.
    Without trusted documents every weight is 0, so that nothing is rejected.
    """
    marks = F.broadcast(trusted_sample(trusted).withColumn("good", F.lit(1)))
    grams = docs.select(docs[doc_id].alias("id"), docs[text].alias("body")).join(marks, "id", "left")
    counts = (
        grams.select("good", F.explode(ngram_buckets(F.col("body"), n_buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("good"))
    )
    raw, target = [0] * n_buckets, [0] * n_buckets
    for row in counts.collect():
        raw[row.bucket], target[row.bucket] = row.raw, row.good
    if not sum(target):
        return [0.0] * n_buckets
    shift = log(sum(raw) + n_buckets) - log(sum(target) + n_buckets)
    return [log(t + 1) - log(r + 1) + shift for t, r in zip(target, raw, strict=True)]


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean weight of a text's n-grams; 0 for a text without any."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")  # folded to one constant

    def mean(buckets: Column) -> Column:
        total = F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(table, b))
        return F.when(F.size(buckets) > 0, total / F.size(buckets)).otherwise(F.lit(0.0))

    return let(ngram_buckets(text, len(weights)), mean)


def quality_signals(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``row`` (all input columns), the counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than ten words, or if more than a
    fifth of its words lie in repeated windows of five; null and empty texts have
    no word and fail.  Others are kept if their score reaches ``threshold``.
    """
    weights = bucket_weights(docs, trusted, doc_id, text)

    def counts(body: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines_with_words(body), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(windows_of(words), repeated_words).alias("n_repeat_words"),
            likelihood_ratio(body, weights).alias("score"),
        )

    # a generated row is computed once; plain columns would be computed again wherever a later filter reads them
    found = let(F.coalesce(docs[text], F.lit("")), lambda body: let(words_of(body), lambda words: counts(body, words)))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.inline(F.array(found)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def keep_good_documents(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return unpacked(quality_signals(docs, trusted, doc_id, text).where("kept"), docs.columns)


def quality_report(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per document: the counts the rules use, the score, and the verdict."""
    return quality_signals(docs, trusted).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
