"""Short codes for vectors: each of four equal parts becomes the number of its nearest codebook entry.

The codebooks are improved by exact k-means.  Each block of vectors has a metric
tree for each part position, built middle-out: anchors take the parts nearest to
them, neighbouring anchors are merged upwards into larger balls, and each
anchor's parts are divided further in the same way.  A ball knows the sum and
number of its parts.  An assignment walks down from the root with the entries that
can still be nearest to some part; a ball inherits them from the one above and
strikes out those it rules out.  With a single entry left, the whole ball goes
to it by its stored sum.  The trees are built once and serve every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.workers import ship_by_value
from courtline.llm.components import stored
from courtline.llm.hot_keys import join_spread

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Parts that a ball may hold without being divided, and vectors that share a tree.
LEAF, BLOCK = 256, 8192


def node_type(width: int) -> np.dtype:
    """A ball: its places in the tree's order, the first ball after those inside it, its radius and the sum of its parts.

    Balls are listed from the top, each right before those inside it.
    """
    return np.dtype([("start", "i4"), ("end", "i4"), ("after", "i4"), ("radius", "f8"), ("sum", "i8", (width,))])


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """Places of the points, divided among about as many anchors as the root of their number."""
    pivots, owner = [points[0]], np.zeros(len(points), np.int64)
    far = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(pivots) ** 2 < len(points) and far.max() > 0:
        new = points[far.argmax()]
        apart = np.sqrt(((np.array(pivots) - new) ** 2).sum(1))
        near = np.flatnonzero(far > apart[owner] / 2 * (1 - 1e-9))  # the others can't be nearer to the new anchor
        distance = np.sqrt(((points[near] - new) ** 2).sum(1))
        taken = distance < far[near]
        owner[near[taken]], far[near[taken]] = len(pivots), distance[taken]
        pivots.append(new)
    return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner))[:-1])


def merged(points: np.ndarray, groups: list[np.ndarray], trees: list) -> list:
    """The groups' trees as one: time and again, the two whose common ball is the smallest become a pair."""
    sizes = np.array([len(g) for g in groups], float)
    centers = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centers, strict=True)])

    def common(i: int) -> np.ndarray:
        apart = np.sqrt(((centers - centers[i]) ** 2).sum(1))
        out = np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
        out[(sizes == 0) | (np.arange(len(out)) == i)] = np.inf
        return out

    table = np.array([common(i) for i in range(len(groups))])
    for _ in groups[1:]:
        i, j = divmod(int(table.argmin()), len(groups))
        trees[i], radii[i] = [trees[i], trees[j]], table[i, j]
        centers[i] = (sizes[i] * centers[i] + sizes[j] * centers[j]) / (sizes[i] + sizes[j])
        sizes[i], sizes[j] = sizes[i] + sizes[j], 0
        table[j], table[:, j] = np.inf, np.inf
        table[i] = table[:, i] = common(i)
    return trees[int(sizes.argmax())]


def divided(points: np.ndarray, places: np.ndarray) -> list | np.ndarray:
    """Pairs of pairs, down to groups of at most LEAF places, or of equal points."""
    groups = anchored(points[places]) if len(places) > LEAF else [places]
    if len(groups) == 1:
        return places
    groups = [places[g] for g in groups]
    return merged(points, groups, [divided(points, g) for g in groups])


def metric_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which balls hold the points, and the balls."""
    order, spans, held = [], [], 0

    def place(tree: list | np.ndarray) -> None:
        nonlocal held
        at, start = len(spans), held
        spans.append(None)
        if isinstance(tree, list):
            for half in tree:
                place(half)
        else:
            order.append(tree)
            held += len(tree)
        spans[at] = start, held, len(spans)

    place(divided(points.astype(float), np.arange(len(points))))
    order = np.concatenate(order)
    balls = np.zeros(len(spans), node_type(points.shape[1]))
    balls["start"], balls["end"], balls["after"] = np.array(spans).T
    for ball in balls:
        inside = points[order[ball["start"] : ball["end"]]]
        ball["sum"] = inside.sum(0)
        ball["radius"] = np.sqrt(((inside - ball["sum"] / len(inside)) ** 2).sum(1).max())
    return order, balls


def nearest(points: np.ndarray, balls: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point, in the tree's order, and the entries' sums and counts of points.

    An entry is struck out if the plane halfway between it and the entry nearest
    to the ball's centre passes the ball by. Bounds leave room for rounding; what remains
    at a leaf is compared in whole numbers, and the lower index wins a tie.
    """
    owner = np.zeros(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2))
    # products of floats are much faster, and exact below 2**53
    kind = float if 4 * points.shape[1] * max(np.abs(points).max(), np.abs(entries).max()) ** 2 < 2**53 else np.int64
    typed, lengths, of_points = entries.astype(kind), (entries**2).sum(1).astype(kind), points.astype(kind)
    centers = balls["sum"] / (balls["end"] - balls["start"])[:, None]
    waiting = [(0, np.arange(len(entries)))]
    while waiting:
        at, left = waiting.pop()
        _, _, after, radius, total = balls[at]
        start, end = int(balls["start"][at]), int(balls["end"][at])
        center = centers[at]
        distance = ((entries[left] - center) ** 2).sum(1)
        best = int(distance.argmin())
        gap, between = distance - distance[best], apart[left[best], left]
        slack = 1e-9 * (1 + distance + center @ center)
        keep = (gap <= 2 * radius * between + slack) & (between > 0)
        keep[best] = True
        left = left[keep]
        if len(left) == 1:
            owner[start:end] = left[0]
            sums[left[0]] += total
            counts[left[0]] += end - start
        elif after > at + 1:
            waiting += [(at + 1, left), (int(balls["after"][at + 1]), left)]
        else:
            found = left[(lengths[left] - 2 * (of_points[start:end] @ typed[left].T)).argmin(1)]
            owner[start:end] = found
            np.add.at(sums, found, points[start:end])
            counts += np.bincount(found, minlength=len(entries))
    return owner, sums, counts


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """``vec_id``, ``vector`` and ``label`` of the rows whose vector has components, all of them finite numbers."""
    whole = F.forall(rows[vector], lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return rows.where((F.size(rows[vector]) > 0) & whole).select(rows[vec_id].alias("vec_id"), rows[vector].alias("vector"), rows[label].alias("label"))


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """One row of floor(SCALE * x) for each vector."""
    width = len(vectors[0])
    if width % PARTS or (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"vectors must have one length, a multiple of {PARTS}")
    out = np.floor(vectors.flatten().to_numpy().astype(float) * SCALE)
    if 4 * width * np.abs(out).max() ** 2 >= 2**63:
        raise ValueError("components are too large for exact distances")
    return out.astype(np.int64).reshape(-1, width)


def tree_blocks(kept: DataFrame) -> DataFrame:
    """A row for each block of vectors: their ids, labels and numbers, and the order and balls of each part's tree."""
    ship_by_value(__name__)
    ids, labels = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                numbers = whole_numbers(block.column(1))
                trees = [metric_tree(part) for part in np.split(numbers, PARTS, axis=1)]
                held = [[block.column(0).to_pylist()], [block.column(2).to_pylist()], [numbers.tobytes()]]
                held += [[[order.astype(np.int64).tobytes() for order, _ in trees]], [[balls.tobytes() for _, balls in trees]]]
                types = [pa.list_(batch.schema.field(0).type), pa.list_(batch.schema.field(2).type), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(held, types, strict=True)], names=["vec_ids", "labels", "numbers", "orders", "balls"])

    return kept.mapInArrow(build, f"vec_ids array<{ids}>, labels array<{labels}>, numbers binary, orders array<binary>, balls array<binary>")


def placed_parts(numbers: bytes, orders: list[bytes], balls: list[bytes], codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
    """For each part position of a block: the tree's order, the parts in it, and what ``nearest`` finds for them."""
    width = codebooks.shape[2]
    parts = np.split(np.frombuffer(numbers, np.int64).reshape(-1, PARTS * width), PARTS, axis=1)
    for part, order, tree, entries in zip(parts, orders, balls, codebooks, strict=True):
        order = np.frombuffer(order, np.int64)
        yield order, part[order], nearest(part[order], np.frombuffer(tree, node_type(width)), entries)


def improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after a round: every used entry is the mean of its parts, rounded down.

    What leaves a task is a sum and a count for each entry, however many vectors it reads.
    """
    ship_by_value(__name__)
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part, (_, _, (_, added, more)) in enumerate(placed_parts(*block, codebooks)):
                    sums[part] += added
                    counts[part] += more
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts.ravel()[used]), pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "n", "sums"])

    found = blocks.select("numbers", "orders", "balls").mapInArrow(add_up, "entry long, n long, sums array<long>")
    total = found.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    out = codebooks.reshape(-1, width).copy()
    for row in total.collect():  # one for each entry at most
        out[row.entry] = np.array(row.sums) // row.n
    return out.reshape(codebooks.shape)


def coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector in the blocks."""
    ship_by_value(__name__)
    ids, labels = (blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_ids", "labels"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)):
                vec_ids, label = (c.slice(i, 1).flatten() for c in batch.columns[:2])
                codes, errors = np.zeros((len(vec_ids), PARTS), np.uint8), np.zeros(len(vec_ids), np.int64)
                for part, (order, points, (owner, _, _)) in enumerate(placed_parts(*block, codebooks)):
                    codes[order, part] = owner
                    errors[order] += ((points - codebooks[part][owner]) ** 2).sum(1)
                text = codes.tobytes().hex()
                code = [text[k : k + 2 * PARTS] for k in range(0, len(text), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays([vec_ids, label, pa.array(code, pa.string()), pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, f"vec_id {ids}, label {labels}, code string, error long")


def vector_codes(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of every usable vector, and the codebooks (part, entry, component).

    The codebooks start from the vectors with the ENTRIES smallest ids. Rows whose
    vector is null or empty, or has a null or non-finite component, are left out.
    Repeated rows count as often as they occur. An empty table gives no rows and empty codebooks.
    """
    kept = usable_vectors(rows, vec_id, vector, label)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    numbers = whole_numbers(first) if len(first) else np.zeros((0, PARTS), np.int64)
    codebooks = np.stack(np.split(numbers, PARTS, axis=1))
    blocks = stored(tree_blocks(kept), "vector-trees")
    for _ in range(ROUNDS if len(first) else 0):
        codebooks = improved(blocks, codebooks)
    return coded(blocks, codebooks), codebooks


def code_report(rows: DataFrame) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes(rows)
    codes = stored(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("key")).agg(F.sum("error").alias("label_error"), F.count("*").alias("size"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_spread(codes, F.col("label"), labels).select("vec_id", "code", "error", "found.label_error", F.lit(digest).alias("codebooks_sha256"))
