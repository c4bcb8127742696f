"""Documents whose sets of word shingles have a high Jaccard similarity, and the groups they link up to.

Two sets can only reach the similarity if their prefixes share a shingle: the
first few shingles of each set under one order of all shingles. That holds for
every order, so several are used. The first finds candidates by a join on
prefix shingles; under the others the prefixes must share a shingle too before
the sets are compared. All orders put frequent shingles last. Their counts are
gathered over the whole corpus: each run of rows reports the shingles that are
frequent in it, which includes all that are frequent overall.

Groups of copies may be large, so pairs within a group are never listed.
Equal sets form one class first. Then each class is compared with one other
class per prefix shingle, the hub of that shingle, which links up nearly all of
a group. Only classes that still lie in different groups are compared pair by
pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.columns import briefly_stored, parked, stored
from tradescope.llm.components import connected
from tradescope.llm.hashing import NOT_SPACE, Words, byte_runs, hashed_words, lower_ascii, mixed, shingles

# A shingle counts as frequent from this share of the rows on; so at most
# (shingles per row) / FREQUENT shingles are broadcast, whatever the corpus.
FREQUENT = 0.002
ORDERS = np.array([0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
PROFILE = (
    "key long, n int, first array<long>, end long, second array<int>, third array<int>, sketch array<long>"
)
SKETCH_BITS = 256
RANGE_STEPS = 4
SLOTS = 1 << 17


def _shingle_runs(texts: pa.Array, size: int) -> Iterator[Words]:
    for _, content, bounds in byte_runs(texts):
        yield shingles(hashed_words(lower_ascii(content), bounds, NOT_SPACE), size)


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that at least FREQUENT of the rows hold, sorted, and the binary magnitude of their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _shingle_runs(batch.column(0), size):
                rows = len(found.bounds) - 1
                values, counts = np.unique(found.hashes, return_counts=True)
                often = counts >= max(2, FREQUENT * rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
                )

    least = FREQUENT * docs.count()
    counted = docs.select("text").mapInArrow(count, "shingle long, n long")
    table = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3.0, least)).toArrow()
    values = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(table["n"].to_numpy()[order]).astype(np.uint64) + np.uint64(1)


def _prefix(
    own: np.ndarray, order: np.uint64, often: tuple[np.ndarray, np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """The set's first shingles under one order, and their ranks in it."""
    values, magnitude = often
    rank = mixed(own * order) >> np.uint64(8)
    if len(values):
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        rank |= np.where(values[at] == own, magnitude[at], np.uint64(0)) << np.uint64(56)
    length = len(own) - (percent * len(own) + 99) // 100 + 1
    first = np.argsort(rank, kind="stable")[: length if len(own) else 0]
    return own[first], rank[first]


def _lists(parts: list[np.ndarray], kind: type) -> pa.Array:
    """Lists of 64-bit values, as values of a kind that holds them."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    values = np.concatenate([*parts, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(f"u{np.dtype(kind).itemsize}").view(kind)))


def _set_key(own: np.ndarray) -> int:
    """Equal for equal sets; 64 bits, so a clash among a billion different sets is a 3 % chance."""
    return int(mixed(own).sum(dtype=np.uint64).view(np.int64)) if len(own) else 0


def _sketch(own: np.ndarray) -> np.ndarray:
    """One bit for each slot of shingles, set where their number is odd.

    Each shingle that only one of two sets has changes one bit, so sketches
    differ in at most as many bits as the sets in shingles.
    """
    odd = np.bincount((own & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _profiles(docs: DataFrame, size: int, percent: int, often) -> DataFrame:
    """For each row (id, text) its set's key and size, and the set's prefix under each order."""
    shared = docs.sparkSession.sparkContext.broadcast(often)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in _shingle_runs(batch.column(1), size):
                bounds = zip(found.bounds[:-1], found.bounds[1:], strict=True)
                sets = [np.unique(found.hashes[begin:end]) for begin, end in bounds]
                prefixes = [[_prefix(s, order, shared.value, percent) for s in sets] for order in ORDERS]
                ends = [int(ranks[-1]) if len(ranks) else 0 for _, ranks in prefixes[0]]
                # The upper half of a rank keeps the order; ranks that fall together only add candidates.
                second, third = ([np.unique(ranks >> np.uint64(32)) for _, ranks in prefix] for prefix in prefixes[1:])
                columns = [
                    batch.column(0).slice(row, len(sets)),
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int32()),
                    _lists([first for first, _ in prefixes[0]], np.int64),
                    pa.array(ends, pa.int64()),
                    _lists(second, np.int32),
                    _lists(third, np.int32),
                    _lists([_sketch(s) for s in sets], np.int64),
                ]
                row += len(sets)
                names = ["id", "key", "n", "first", "end", "second", "third", "sketch"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(profile, f"id {docs.schema[0].dataType.simpleString()}, {PROFILE}")


def _sets(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the classes in `pairs`."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _shingle_runs(batch.column(0), size):
                bounds = zip(found.bounds[:-1], found.bounds[1:], strict=True)
                sets = [np.unique(found.hashes[begin:end]) for begin, end in bounds]
                keys = pa.array([_set_key(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, _lists(sets, np.int64)], ["key", "shingles"])

    ids = pairs.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    # A bounded list of hash slots drops most other texts before the join would shuffle them.
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    likely = docs.withColumn("slot", slot).join(F.broadcast(ids.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    texts = likely.join(ids, "id", "left_semi").select("text")
    return texts.mapInArrow(collect, "key long, shingles array<long>")


def _alike(n: Column, m: Column, percent: int) -> Column:
    """Whether two sets of these sizes can reach the similarity at all."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys with the table's columns for both, named _a and _b."""
    left, right = (table.select([F.col(c).alias(f"{c}_{side}") for c in table.columns]) for side in "ab")
    return pairs.join(left, F.col("a") == F.col("key_a")).join(right, F.col("b") == F.col("key_b"))


def _near(percent: int) -> Column:
    """Whether the sketches of a and b leave room for a link."""
    bits = [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)]
    return (100 + percent) * sum(bits[1:], bits[0]) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _room(order: str, percent: int) -> Column:
    """Whether the prefixes of a and b under an order share ranks and leave room for a link.

    The ranks are sorted. What lies before the end of both prefixes and is in
    one of them only, is in one of the sets only.
    """
    a, b = F.col(f"{order}_a"), F.col(f"{order}_b")
    end = F.least(F.element_at(a, -1), F.element_at(b, -1))
    own, other, shared = (F.size(F.filter(x, lambda rank: rank < end)) for x in (a, b, F.array_intersect(a, b)))
    differing = own + other - 2 * shared
    return F.arrays_overlap(a, b) & ((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that reach the similarity.

    Sketches and the prefixes under the other orders rule out most pairs.
    Whole sets are built and compared only for the rest.
    """
    light = _sides(pairs, classes.drop("first", "end")).where(
        _near(percent) & _room("second", percent) & _room("third", percent)
    )
    total = F.col("n_a") + F.col("n_b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    with (
        briefly_stored(light.select("a", "b", "id_a", "id_b", "n_a", "n_b"), "candidate-pairs") as likely,
        briefly_stored(_sets(docs, likely, size), "shingle-sets") as sets,
    ):
        both = _sides(likely, sets)
        return parked(both.where((100 + percent) * shared >= percent * total).select("a", "b"))


def _can_link(percent: int) -> Column:
    """Whether classes a and b can be similar, by their sizes and the places of a shared shingle.

    Both sets must have the needed number of shingles left from the first
    shared one on.
    """
    n_a, n_b = F.col("n_a"), F.col("n_b")
    left = F.least(n_a - F.col("place_a"), n_b - F.col("place_b"))
    return _alike(n_a, n_b, percent) & ((100 + percent) * left >= percent * (n_a + n_b))


def _spokes(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class and the hub of one of its prefix shingles.

    The hub is the class that shares most of its prefix with others: in a group
    of edited copies the least edited one, which the others are closest to.
    """
    central = shared.groupBy("key").agg((F.count(F.lit(1)) / F.max("n")).alias("central"))
    ranked = shared.join(central, "key")
    hubs = ranked.groupBy("shingle").agg(F.max(F.struct("central", "key", "n", "place")).alias("hub"))
    hubs = hubs.select(F.col("shingle").alias("shingle_b"), *[F.col(f"hub.{c}").alias(f"{c}_b") for c in ("key", "n", "place")])
    one = shared.select([F.col(c).alias(f"{c}_a") for c in shared.columns])
    pairs = one.join(hubs, F.col("shingle_a") == F.col("shingle_b")).where("key_a <> key_b")
    return pairs.where(_can_link(percent)).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _prefixes_near(percent: int) -> Column:
    """Whether the prefixes of a and b leave room for a link.

    Of the set whose prefix ends first, every prefix shingle that the other
    prefix lacks is missing in the other set. Of the other set, that holds up
    to the last shared shingle.
    """
    differing = -2 * F.col("shared")
    for side, other in ("ab", "ba"):
        n, end, last = (F.col(f"{c}_{side}") for c in ("n", "end", "last"))
        length = n - F.floor((percent * n + 99) / 100) + 1
        differing += F.when(end <= F.col(f"end_{other}"), length).otherwise(last + 1)
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _size_range(n: Column, percent: int) -> Column:
    """Number of the size range that n lies in; similar sets lie in the same or in neighbouring ranges."""
    return F.floor(F.log(n.cast("double")) / float(RANGE_STEPS * np.log(100 / percent)) + 1e-9).cast("int")


def _postings(classes: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles of all classes, each named together with a size range.

    So classes of unlike sizes never meet, however many shingles they share by
    chance. A class counts in its own range, and in the next one if similar sets
    may lie there. Two similar sets then meet in the range of the larger one,
    which is the only range where one of them is at home and both are present.
    """
    home, reach = _size_range(F.col("n"), percent), _size_range(F.col("n") * 100 / percent, percent)
    ranges = F.when(reach > home, F.array(home, home + 1)).otherwise(F.array(home))
    placed = classes.select("key", "n", "first", F.posexplode(ranges).alias("beyond", "range"))
    exploded = placed.select("key", "n", "beyond", "range", F.posexplode("first").alias("place", "shingle"))
    return exploded.select(
        "key", "n", "place", (F.col("beyond") == 0).alias("home"), F.xxhash64("shingle", "range").alias("shingle")
    )


def _open_shingles(shared: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """The prefix shingles that classes of different groups share, with these classes."""
    placed = shared.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "shingle", "key", "n", "place", "home", F.coalesce("root", "key").alias("root")
    )
    split = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(split.select("shingle"), "shingle", "left_semi").join(
        classes.select("key", "end", "sketch"), "key"
    )


def _open_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share an open shingle, lie in different groups and may be similar.

    Copies of one text with too many edits each share shingles without being
    similar, so the join itself compares sketches and passes few such pairs on.
    """
    one, two = (placed.select([F.col(c).alias(f"{c}_{side}") for c in placed.columns]) for side in "ab")
    found = (
        one.join(two, F.col("shingle_a") == F.col("shingle_b"))
        .where(
            (F.col("root_a") != F.col("root_b"))
            & (F.col("key_a") < F.col("key_b"))
            & (F.col("home_a") | F.col("home_b"))
            & _alike(F.col("n_a"), F.col("n_b"), percent)
            & _near(percent)
        )
        .groupBy(F.col("key_a").alias("a"), F.col("key_b").alias("b"))
        .agg(
            F.count(F.lit(1)).alias("shared"),
            *[F.max(f"place_{side}").alias(f"last_{side}") for side in "ab"],
            *[F.first(f"{c}_{side}").alias(f"{c}_{side}") for c in ("n", "end") for side in "ab"],
        )
    )
    return found.where(_prefixes_near(percent)).select("a", "b")


def similar_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each row its identifier, n_shingles and component_id.

    Texts link when the Jaccard similarity of their sets of `size`-word
    shingles is at least `percent` hundredths; component_id is the smallest
    identifier that links lead to. Words are separated by ASCII white space and
    A-Z count as lower case. A text with fewer words is one shingle; null and
    empty texts have none and stay alone. Rows that repeat an identifier give
    a row each.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    often = frequent_shingles(docs, size)
    named = [F.first(c).alias(c) for c in ("n", "first", "end", "second", "third", "sketch")]
    with briefly_stored(_profiles(docs, size, percent, often), "shingle-profiles") as profiles:
        rows = stored(profiles.select("id", "key", "n"), "shingle-rows")
        found = profiles.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), *named)
        classes = stored(found, "shingle-classes")

    postings = _postings(classes, percent)
    several = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("classes"), F.max("home").alias("home"))
    several = several.where("classes > 1 and home")
    with briefly_stored(postings.join(several.select("shingle"), "shingle", "left_semi"), "shared-shingles") as shared:
        links = _links(_spokes(shared, percent), classes, docs, size, percent)
        rest = stored(_open_shingles(shared, classes, connected(links)), "open-shingles")
    groups = connected(links.union(_links(_open_pairs(rest, percent), classes, docs, size, percent)))

    members = parked(groups.withColumnRenamed("node", "key").join(classes.select("key", "id"), "key"))
    smallest = members.groupBy("root").agg(F.min("id").alias("smallest"))
    linked = members.join(smallest, "root").select("key", "smallest")
    firsts = classes.select("key", F.col("id").alias("own")).join(linked, "key", "left")
    component = F.coalesce("smallest", "own", "id")
    return rows.join(firsts, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return similar_groups(docs, size=3, percent=90)
