"""Near-duplicate documents by order MinHash.

Each text becomes a sequence of five-word runs, each labelled by how often it
occurred before in the text.  For every coordinate of the sketch, a hash function
picks the two smallest labelled runs, and their hashes in text order are the
coordinate's value.  Two texts agree on it only if they share both runs in the
same order, so agreement follows edit similarity and not just shared content.

Equal sketch values make a bucket.  Its members are compared with two leaders
first: the one whose sketch is the most common over all its buckets (the text
that others were edited from), and one drawn by hash.  A candidate pair counts if
the texts' words, aligned in order within a band, agree to at least 0.8.  Groups
are the connected components.  Small buckets that still span several groups are then
compared in full.  The texts of large ones meet by their rarest words: of two texts that agree to 0.8, each has at
least 0.8 of its words in the other, so the fifth of its words that is the rarest, and one more,
can't all be missing there.  No pair of a bucket is lost that way, while a
passage that many texts share makes no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value
from courtline.llm.components import connected_components, stored
from courtline.llm.columns import packed, unpacked
from courtline.llm.words import WordNumbers, shingles

#: Coordinates of a sketch. With one word in twenty changed at random, two texts share 0.63 of their runs and so a
#: coordinate with probability 0.4; they miss all with 0.0003. If they barely agree to MIN_SIMILARITY, with 0.07.
SKETCH = 16
MIN_SIMILARITY = 0.8
#: Members that each bucket is compared with at first.
LEADERS = 2
#: Texts of a bucket that are compared at once, and places that a text's words are counted in.
BLOCK, COUNTS = 128, 256
#: Places for the texts of buckets that are compared in full. In long texts, words that differ often share one of COUNTS places.
FINE_COUNTS = 4 * COUNTS
#: Size up to which buckets may be compared in full.
SMALL = 2048
#: Places that the words of texts in larger buckets are counted in, to tell rare ones.
WORD_PLACES = 1 << 16
SEEDS = np.random.default_rng(20240501).integers(1, 2**63, (SKETCH, 2), np.uint64) | np.uint64(1)

LAST = np.uint64(2**64 - 1)


def labelled(runs: np.ndarray) -> np.ndarray:
    """The hashes of runs or words, each mixed with the number of equal ones before it."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    if new.all():
        return runs
    starts = np.flatnonzero(new)
    nth = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    out = runs.copy()
    out[order] ^= nth.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return out


def sketch(words: np.ndarray) -> np.ndarray:
    """The text's sketch; empty for a text without words."""
    runs = shingles(words)
    if not len(runs):
        return np.zeros(0, np.int64)
    runs, picked = labelled(runs), np.zeros((2, SKETCH), np.uint64)
    for k, (a, b) in enumerate(SEEDS):
        mixed = (runs ^ b) * a
        mixed ^= mixed >> np.uint64(32)
        first = int(mixed.argmin())
        mixed[first] = LAST
        second = int(mixed.argmin())
        picked[:, k] = runs[min(first, second)], runs[max(first, second)]
    out = picked[0] * np.uint64(0x9E3779B97F4A7C15)
    out = ((out ^ out >> np.uint64(31)) + picked[1]) * np.uint64(0xD6E8FEB86659FD93)
    return (out ^ out >> np.uint64(32)).view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray, need: int) -> int:
    """Length of the longest common subsequence of ``a`` and ``b`` if it reaches ``need``, else something less.

    Only words that both have can be aligned; these mostly come in equal order, and
    are then counted at once. Otherwise each row of the table is one integer, a bit
    for each column, and only the band of columns that ``need`` allows is kept.
    """
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    if min(len(a), len(b)) < need or np.array_equal(a, b):
        return min(len(a), len(b))
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    a, b = a[head:], b[head:]
    band = max(1, len(a) + len(b) - 2 * (need - head))  # more steps aside leave too few matches
    places: dict[int, int] = {}
    for i, run in enumerate(a.tolist()):
        places[run] = places.get(run, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for j, run in enumerate(b.tolist()):
        low = max(0, j - band)
        match = (places.get(run, 0) >> low << low) & ((1 << min(len(a), j + band + 1)) - 1)
        common = row & match
        row = ((row + common) | (row - common)) & full
    return head + len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Words aligned in order, as a share of the words of both texts; 0 if below MIN_SIMILARITY."""
    need = int(np.ceil(MIN_SIMILARITY * (len(a) + len(b)) / (1 + MIN_SIMILARITY) - 1e-9))
    if min(len(a), len(b)) < need:
        return 0.0
    same = aligned(a, b, need)
    return same / (len(a) + len(b) - same) if same >= need else 0.0


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``words_hash`` (equal for texts with the same words), ``sketch`` and ``counts`` of each document with words."""
    ship_by_value(__name__)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            whole, found, counts = [], [], []
            for t in batch.column(1):
                words = numbers.of(t.as_py())
                found.append(sketch(words).tolist())
                whole.append(digest(words))
                counts.append(word_counts(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(whole, pa.binary()), pa.array(found, pa.list_(pa.int64())), pa.array(counts, pa.binary())], names=["doc_id", "words_hash", "sketch", "counts"]
            )

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).where(F.col("doc_id").isNotNull())
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(draw, f"doc_id {kind}, words_hash binary, sketch array<long>, counts binary").where(F.size("sketch") > 0)


def digest(words: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(words.tobytes())


def word_counts(words: np.ndarray, places: int = COUNTS) -> bytes:
    """How many of the text's words fall into each of so many places by their hash, a byte each, 255 for more, too; then all its words, in four bytes."""
    return np.minimum(np.bincount(words % places, minlength=places), 255).astype(np.uint8).tobytes() + np.uint32(len(words)).tobytes()


def fine_counts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``counts`` in FINE_COUNTS places."""
    ship_by_value(__name__)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            counts = [word_counts(numbers.of(t.as_py()), FINE_COUNTS) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], names=["doc_id", "counts"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).where("doc_id IS NOT NULL")
    return rows.mapInArrow(count, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, counts binary")


def bucket_members(distinct: DataFrame) -> DataFrame:
    """Each text's buckets that others are in too: ``k``, ``value``, ``size``, the text's ``turn`` to lead, and its ``group``: itself.

    Turn 0 has the text whose sketch is the most common over all its buckets; the
    others are drawn from 1 to the bucket's size.
    """
    drawn = distinct.select("doc_id", F.posexplode("sketch").alias("k", "value"))
    sizes = drawn.groupBy("k", "value").agg(F.count("*").alias("size")).where("size > 1")
    held = drawn.join(sizes, ["k", "value"])
    weight = held.groupBy("doc_id").agg(F.sum(F.log2("size")).alias("weight"))
    held = held.join(weight, "doc_id")
    first = held.groupBy("k", "value").agg(F.min_by("doc_id", F.struct(-F.col("weight"), "doc_id")).alias("first"))
    turn = F.when(F.col("doc_id") == F.col("first"), 0).otherwise(1 + F.pmod(F.xxhash64("k", "doc_id"), "size"))
    return held.join(first, ["k", "value"]).select("k", "value", "doc_id", "size", turn.alias("turn"), F.xxhash64("doc_id").alias("group"))


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that span several groups, with their group."""
    members = members.drop("group").join(groups.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    members = members.withColumn("group", F.xxhash64(F.coalesce("component", "doc_id"))).drop("component")
    several = members.groupBy("k", "value").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    return members.join(several.select("k", "value"), ["k", "value"])


def candidate_pairs(members: DataFrame, counts: DataFrame, leaders: int | None = LEADERS) -> DataFrame:
    """``a`` and ``b``: texts of different groups with the leaders of their buckets, which are those with a turn below ``leaders``, or all.

    Pairs whose word counts differ too much for MIN_SIMILARITY are left out,
    which loses no link. A bucket is compared in blocks, so that its pairs never become rows.
    """
    ship_by_value(__name__)
    members = members.join(counts, "doc_id")
    block = F.pmod(F.xxhash64("doc_id", "k"), F.ceil(F.col("size") / BLOCK))
    blocks = lambda rows, name: rows.groupBy("k", "value", block.alias(name)).agg(F.collect_list(F.struct("doc_id", "group", "turn", "counts")).alias(f"{name}_texts"))
    both = blocks(members, "all").join(blocks(members if leaders is None else members.where(F.col("turn") < leaders), "leading"), ["k", "value"]).select("all_texts", "leading_texts")
    kind = members.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (ids, *texts), (leader_ids, *leaders) = map(block_columns, batch.columns)
            found = [np.zeros((2, 0), np.int64)]
            for (start, end), (first, last) in zip(pairwise(texts.pop()), pairwise(leaders.pop()), strict=True):
                near = may_be_near(*[x[start:end] for x in texts], *[x[first:last] for x in leaders])
                found.append(near + np.array([[start], [first]]))
            at, leader_at = map(pa.array, np.concatenate(found, axis=1))
            yield pa.RecordBatch.from_arrays([ids.take(at), leader_ids.take(leader_at)], names=["a", "b"])

    pairs = both.mapInArrow(compare, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def block_columns(blocks: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, groups, turns, lengths in words and word counts of all texts in the blocks, and where each block starts and the last ends."""
    ids, groups, turns, counts = blocks.flatten().flatten()
    ends = np.cumsum(blocks.value_lengths().to_numpy())
    counts = counts.to_pylist()
    counts = np.frombuffer(b"".join(counts), np.uint8).reshape(-1, len(counts[0]) if counts else COUNTS + 4)
    lengths, counts = counts[:, -4:].copy().view(np.uint32)[:, 0].astype(np.int64), counts[:, :-4].astype(np.int16)
    return ids, groups.to_numpy(), turns.to_numpy(), lengths, counts, np.concatenate([[0], ends])


def may_be_near(
    groups: np.ndarray, turns: np.ndarray, lengths: np.ndarray, counts: np.ndarray,
    leader_groups: np.ndarray, leader_turns: np.ndarray, leader_lengths: np.ndarray, leader_counts: np.ndarray,
) -> np.ndarray:
    """Places of texts and of leaders that are in different groups, and whose counts allow MIN_SIMILARITY.

    Texts with u words in either and d of them in one only agree to at most
    1 - d / u. The counts differ by no more than d, even where they stop at 255, and u is half of d and of both lengths.
    Finer counts are added up to COUNTS places first, which rules out most pairs.
    """
    at, leader = np.nonzero((groups[:, None] != leader_groups) & (turns[:, None] >= leader_turns))
    for places in sorted({COUNTS, counts.shape[1]}):
        texts, leaders = (c.reshape(len(c), -1, places).sum(axis=1, dtype=np.int16) for c in (counts, leader_counts))
        keep = [np.zeros(0, np.int64)]
        for start in range(0, len(at), 4096):
            x, y = at[start : start + 4096], leader[start : start + 4096]
            differ, both = np.abs(texts[x] - leaders[y]).sum(axis=1), lengths[x] + leader_lengths[y]
            keep.append(start + np.flatnonzero(differ <= (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * both + 1e-9))
        keep = np.concatenate(keep)
        at, leader = at[keep], leader[keep]
    return np.stack([at, leader])


def verified(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The pairs whose texts agree to at least MIN_SIMILARITY."""
    ship_by_value(__name__)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            keep = [
                similarity(numbers.of(x.as_py()), numbers.of(y.as_py())) > 0
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    kind = docs.schema[doc_id].dataType.simpleString()
    return both.mapInArrow(check, f"a {kind}, b {kind}")


def sharing_rare_words(apart: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Buckets, like those of ``bucket_members``, of the texts that share one of their rarest words; all lead.

    ``apart`` has ``doc_id`` and ``group`` of the texts. Any fixed order of words is right
    here; counting them in WORD_PLACES by their hash is near enough to tell rare ones.
    """
    ship_by_value(__name__)
    kind = apart.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            found = [labelled(numbers.of(t.as_py()).view(np.uint64)).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["doc_id", "group", "words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_PLACES, np.int64)
        for batch in batches:
            for words in batch.column(0):
                total += np.bincount((np.frombuffer(words.as_py(), np.uint64) % WORD_PLACES).astype(np.int64), minlength=WORD_PLACES)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])

    texts = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"))
    words = stored(apart.join(texts, apart.doc_id == texts.id).select("doc_id", "group", "text").mapInArrow(number, f"doc_id {kind}, group long, words binary"), "words")
    often = np.zeros(WORD_PLACES, np.int64)
    for place, n in words.select("words").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():  # WORD_PLACES rows at most
        often[place] = n

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for held in batch.column(2):
                held = np.frombuffer(held.as_py(), np.uint64)
                order = np.lexsort((held, often[(held % WORD_PLACES).astype(np.int64)]))
                chosen.append(held[order[: len(held) - int(np.ceil(MIN_SIMILARITY * len(held) - 1e-9)) + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(chosen, pa.list_(pa.int64()))], names=["doc_id", "group", "rare"])

    rare = words.mapInArrow(choose, f"doc_id {kind}, group long, rare array<long>").select("doc_id", "group", F.explode("rare").alias("value"))
    sizes = rare.groupBy("value").agg(F.count("*").alias("size"), F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    return rare.join(sizes, "value").select(F.lit(0).alias("k"), "value", "doc_id", "size", F.lit(0).alias("turn"), "group")


def linked_groups(distinct: DataFrame, counts: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id`` and ``component`` of every text with a link to another."""
    members = stored(bucket_members(distinct), "bucket-members")
    groups = connected_components(stored(verified(candidate_pairs(members, counts), docs, doc_id, text), "links"))
    apart = stored(still_apart(members, groups).where(F.col("size") > LEADERS), "bucket-members")
    small, large = apart.where(F.col("size") <= SMALL), apart.where(F.col("size") > SMALL)
    buckets = small
    if not large.isEmpty():
        buckets = small.unionByName(stored(sharing_rare_words(large.select("doc_id", "group").distinct(), docs, doc_id, text), "rare-words"))
    buckets = buckets.withColumn("turn", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)))  # all lead, each in its own turn: pairs are compared once
    links = stored(verified(candidate_pairs(buckets, fine_counts(docs, doc_id, text), None), docs, doc_id, text), "links")
    return groups if links.isEmpty() else connected_components(links.unionAll(groups.select("id", "component")))


def unique_ids(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``row`` (all columns), ``id`` and ``text``. Rows that share an id are told apart by a number beside it."""
    rows = packed(docs, id=docs[doc_id], text=docs[text])
    if rows.where("id is not null").groupBy("id").count().where("count > 1").isEmpty():
        return rows
    numbered = F.when(F.col("id").isNotNull(), F.struct("id", F.monotonically_increasing_id().alias("n")))
    return stored(rows.withColumn("id", numbered), "numbered-documents")


def groups_of(rows: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id of its group, of every text with words and an id."""
    drawn = stored(sketches(rows, "id", "text"), "sketches")
    same = drawn.groupBy("words_hash").agg(F.min("doc_id").alias("first"), F.min_by("sketch", "doc_id").alias("sketch"))
    distinct = stored(same, "distinct-texts")
    groups = linked_groups(distinct.select(F.col("first").alias("doc_id"), "sketch"), drawn.select("doc_id", "counts"), rows, "id", "text")
    members = drawn.select("doc_id", "words_hash").join(distinct.select("words_hash", "first"), "words_hash")
    members = members.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    return members.select(F.col("doc_id").alias("id"), F.coalesce("component", "first").alias("group"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest id of the group, for every document.

    Texts with the same words in the same order are in one group. Texts without
    words, null ones included, and rows with a null id, are groups of their own.
    Rows that share an id are grouped each by its own text.
    """
    rows = unique_ids(docs, doc_id, text)
    found = rows.select("id").join(groups_of(rows), "id", "left").select(F.col("id").alias("doc_id"), F.coalesce("group", "id").alias("group_id"))
    repeated = rows.schema["id"].dataType != docs.schema[doc_id].dataType
    return found.select("doc_id.id", "group_id.id").toDF("doc_id", "group_id") if repeated else found


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    rows = unique_ids(docs, doc_id, text)
    others = groups_of(rows).where("id != group").select("id")
    return unpacked(rows.join(others, "id", "left_anti"), docs.columns)
