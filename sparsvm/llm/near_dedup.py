"""Find near-duplicate documents by sketches of their word shingles.

1. Each text becomes a set of hashed shingles, and each set a sketch whose coordinates
   agree between two sets with the probability of their Jaccard similarity. Texts
   with equal sets form one class and are handled once.
2. Classes that agree in a whole band of coordinates share a bucket.
3. In each bucket every class proposes its most similar neighbour. The proposals are
   checked on the full sets, and the links found form components. This is repeated
   with neighbours in other components until no proposal is a link.
4. In buckets that still hold several components, all pairs across components that
   the sketches don't rule out are checked as well. So no link between different
   components is left out, and pairs inside a component need no check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import read_table, stored
from sparsvm.llm.components import connected_components
from sparsvm.llm.pieces import Numbers, per_text_sums, ranges, slices
from sparsvm.session import broadcast_if_small

SHINGLE = 5  # words
# A pair of sets is similar when NUMERATOR of DENOMINATOR parts of their union are shared.
NUMERATOR, DENOMINATOR = 75, 100
# A sketch has BANDS bands of 4 coordinates of 16 bits. Two sets with similarity 0.75
# share no band with a probability of 5 in a million.
BANDS = 32
COORDINATES = 4 * BANDS
# Sketches with fewer equal coordinates are ruled out: for similarity 0.75, whose mean
# is 96, that is five standard deviations below.
LEAST_EQUAL = 72
BLOCK = 1024  # most classes of a bucket on either side of one comparison
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (multiplications and shifts of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sets of hashed shingles; each distinct word is hashed once."""

    def __init__(self, max_words: int = 500_000):
        self.max_words = max_words
        self.numbers, self.hashes = Numbers(), np.zeros(0, np.uint64)

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the ascending distinct hashes of its shingles.

        Words are parted by ASCII white space, with A-Z lower-cased; a text of fewer
        than SHINGLE words is one shingle, one without words has none.
        """
        if len(self.numbers) > self.max_words:
            self.numbers, self.hashes = Numbers(), np.zeros(0, np.uint64)
        lists = [(t or "").encode().lower().split() for t in texts]
        numbers = np.array([self.numbers[w] for x in lists for w in x], np.int64)
        if self.numbers.fresh:
            new = np.array([xxhash.xxh3_64_intdigest(w) for w in self.numbers.fresh], np.uint64)
            self.hashes, self.numbers.fresh = np.concatenate([self.hashes, new]), []
        words = self.hashes[numbers]
        joined = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for j in range(SHINGLE):
            joined = _mix(joined * ODD + words[j : j + len(joined)])
        found, begin = [], 0
        for words_here in map(len, lists):
            end = begin + words_here
            if words_here >= SHINGLE:
                found.append(np.unique(joined[begin : end - SHINGLE + 1]))
            else:
                short = np.full(min(1, words_here), words_here, np.uint64)
                for j in range(words_here):
                    short = _mix(short * ODD + words[begin + j])
                found.append(short)
            begin = end
        return found


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Fast similarity sketches: one row of COORDINATES 16-bit values for each non-empty set.

    In each round every element falls into one coordinate by its hash, and the
    smallest hash stays; a coordinate filled in an earlier round stays as it is. After
    as many rounds as there are coordinates, each further round puts all elements into
    one given coordinate, so every coordinate is filled in the end.
    """
    sketch = np.zeros((len(sets), COORDINATES), np.uint16)
    empty = np.ones((len(sets), COORDINATES), bool)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([np.zeros(0, np.uint64), *sets])
    highest = np.uint64(0xFFFFFFFFFFFFFFFF)
    for turn in range(2 * COORDINATES):
        if not len(elements):
            break
        hashes = _mix(elements + np.uint64(int(ODD) * (turn + 1) % 2**64))
        places = (hashes >> np.uint64(57)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        smallest = np.full(empty.size, highest)
        np.minimum.at(smallest, owners * COORDINATES + places, hashes << np.uint64(7))
        smallest = smallest.reshape(empty.shape)
        new = empty & (smallest != highest)
        sketch[new] = (smallest[new] >> np.uint64(40)).astype(np.uint16)
        empty &= ~new
        if turn % 4 == 0:
            left = empty.any(1)[owners]
            elements, owners = elements[left], owners[left]
    return sketch


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the set (key1, key2) and the sketch, a long for each band."""
    held: dict[str, Shingler] = {}

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = held.setdefault("shingler", Shingler())
        for batch, texts in slices(batches, "text", 2_000_000):
            sets = shingler.sets(texts)
            sizes = np.array([len(s) for s in sets])
            elements = np.concatenate([np.zeros(0, np.uint64), *sets])
            keys = [per_text_sums(_mix(elements + np.uint64(k)), sizes).view(np.int64) for k in (1, 2)]
            bands = sketches(sets).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, bands.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, keys), lists],
                ["doc_id", "n_shingles", "key1", "key2", "sketch"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, key1 long, key2 long, sketch array<long>")


def _members(classes: DataFrame) -> DataFrame:
    """Buckets of several classes: band, key, id and the bucket's size, one row per class in it."""
    bands = classes.select("id", F.posexplode("sketch").alias("band", "key"))
    sizes = bands.groupBy("band", "key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    return stored(bands.join(stored(sizes, "buckets"), ["band", "key"]), "bucket-members")


def _candidates(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its number, all classes, and the positions (x, y) and equal coordinates of its pairs.

    Pairs stand between a left and a right class of different components and have at
    least LEAST_EQUAL equal coordinates. A pair comes up only in the first band that
    its classes share.
    """
    lists = batch.column("classes")
    rows = lists.values
    components, left, right = (rows.field(n).to_numpy(zero_copy_only=False) for n in ("component", "left", "right"))
    bands = rows.field("sketch").values.to_numpy().reshape(-1, BANDS)
    coordinates = bands.view(np.uint16).reshape(-1, COORDINATES).astype(np.uint8)
    offsets = lists.offsets.to_numpy()
    for block, band, begin, end in zip(*(batch.column(n).to_pylist() for n in ("block", "band")), offsets, offsets[1:]):
        lefts, rights = begin + np.flatnonzero(left[begin:end]), begin + np.flatnonzero(right[begin:end])
        found = [np.zeros((3, 0), np.int64)]
        for i in range(0, len(lefts), 64):
            some = lefts[i : i + 64]
            equal = np.count_nonzero(coordinates[some, None] == coordinates[None, rights], axis=2)
            equal[components[some, None] == components[None, rights]] = 0
            x, y = np.nonzero(equal >= LEAST_EQUAL)
            first = ~(bands[some[x], :band] == bands[rights[y], :band]).any(1)
            found.append(np.array([some[x], rights[y], equal[x, y]])[:, first])
        yield block, rows, *np.concatenate(found, 1)


def _nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each left class (a) with its most similar partner (b) in the block."""
    for batch in batches:
        found = [np.zeros((3, 0), np.int64)]
        for _, rows, x, y, equal in _candidates(batch):
            order = np.lexsort((-equal, x))
            best = order[np.diff(x[order], prepend=-1) > 0]
            found.append(np.array([x[best], y[best], equal[best]]))
        x, y, equal = np.concatenate(found, 1)
        ids = batch.column("classes").values.field("id").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(ids[y]), pa.array(equal)], ["a", "b", "equal"])


def _in_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes of each block that are in any of its pairs."""
    for batch in batches:
        for block, rows, x, y, _ in _candidates(batch):
            for side, places in (("left", np.unique(x)), ("right", np.unique(y))):
                own = rows.take(pa.array(places))
                columns = [pa.array(np.full(len(places), block)), own.field("id"), own.field("component")]
                columns.append(pa.array(np.full(len(places), side == "left")))
                yield pa.RecordBatch.from_arrays(columns, ["block", "id", "component", "left"])


def _listed(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the sketches to classes and list the classes of each block."""
    classes = F.collect_list(F.struct("id", "component", "sketch", "left", "right"))
    return rows.join(sets, "id").groupBy("block", "band").agg(classes.alias("classes"))


def _nearest_pairs(blocks: DataFrame) -> DataFrame:
    """Each left class with its most similar partner in all its blocks, every pair once."""
    found = blocks.mapInArrow(_nearest, "a long, b long, equal long")
    best = found.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _whole_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Blocks of classes that share a bucket; large buckets are dealt out by hash."""
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    rows = members.select("band", F.xxhash64("band", "key", part).alias("block"), "id", F.col("id").alias("component"))
    return _listed(rows.withColumns({"left": F.lit(True), "right": F.lit(True)}), sets)


def _open_buckets(members: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Blocks of classes whose bucket still holds several components.

    Left are the classes outside the bucket's largest component, right are all. Both
    are dealt out by hash, and every left part meets every right part.
    """
    rows = stored(members.join(components, "id").select("band", "key", "size", "id", "component"), "bucket-components")
    counts = rows.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("band", "key").agg(
        F.max(F.struct("n", "component")).component.alias("main"), F.max("n").alias("n_main"), F.count("*").alias("n_components")
    )
    main = stored(main.where(F.col("n_components") > 1).drop("n_components"), "open-buckets")
    rows = rows.join(main, ["band", "key"])
    lefts, rights = F.ceil((F.col("size") - F.col("n_main")) / BLOCK), F.ceil(F.col("size") / BLOCK)
    own = F.xxhash64("id")
    left = rows.where(F.col("component") != F.col("main")).select(
        "band", "key", "id", "component", F.lit(True).alias("left"), F.lit(False).alias("right"),
        F.pmod(own, lefts).alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), rights - 1)).alias("j"),
    )
    right = rows.select(
        "band", "key", "id", "component", F.lit(False).alias("left"), F.lit(True).alias("right"),
        F.explode(F.sequence(F.lit(0).cast("long"), lefts - 1)).alias("i"), F.pmod(own, rights).alias("j"),
    )
    both = left.unionByName(right)
    return _listed(both.withColumn("block", F.xxhash64("band", "key", "i", "j")).drop("key", "i", "j"), sets)


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return DENOMINATOR * shared >= NUMERATOR * (len(a) + len(b) - shared)


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    ids = stored(ids.distinct(), "near-ids")
    return docs.join(broadcast_if_small(ids, ids.count(), 64), "doc_id", "left_semi")


def _block_links(classes: pa.StructArray) -> list[tuple[int, int]]:
    """One link for each two components of a block that have any between a left and a right class."""
    ids, components, left = (classes.field(n).to_numpy(zero_copy_only=False) for n in ("id", "component", "left"))
    lists = classes.field("shingles")
    codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    rights = np.flatnonzero(~left)
    right_codes, own = codes[ranges(starts[rights], sizes[rights])], np.zeros(codes.max(initial=0) + 1, bool)
    links, linked = [], set()
    for x in np.flatnonzero(left):
        mine = codes[starts[x] : starts[x] + sizes[x]]
        own[mine] = True
        shared = per_text_sums(own[right_codes], sizes[rights])
        own[mine] = False
        similar = DENOMINATOR * shared >= NUMERATOR * (sizes[x] + sizes[rights] - shared)
        for y in rights[similar & (components[rights] != components[x])]:
            if (components[x], components[y]) not in linked:
                linked.add((components[x], components[y]))
                links.append((ids[x], ids[y]))
    return links


def _remaining_links(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between components, checked on full sets for all pairs of the blocks.

    The sets of a block's classes travel together, so pairs never become rows.
    """
    rows = stored(blocks.mapInArrow(_in_pairs, "block long, id long, component long, left boolean"), "near-blocks")

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch, texts in slices(batches, "text", 1_000_000):
            sets = [s.view(np.int64) for s in shingler.sets(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [pair for i in range(batch.num_rows) for pair in _block_links(batch.column("classes")[i].values)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    sets = _texts_of(rows.select(F.col("id").alias("doc_id")), docs).mapInArrow(shingles, "id long, shingles array<long>")
    classes = F.collect_list(F.struct("id", "component", "left", "shingles")).alias("classes")
    listed = rows.join(sets, "id").groupBy("block").agg(classes)
    return stored(listed.select("classes").mapInArrow(link, "a long, b long"), "near-links")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = stored(pairs, "near-pairs")
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch, firsts in slices(batches, "text_a", 1_000_000):
            seconds = batch.column("text_b").to_pylist()
            similar = [_similar(a, b) for a, b in zip(shingler.sets(firsts), shingler.sets(seconds))]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long"), "near-links")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that new links connect."""
    for end in ("a", "b"):
        label = components.select(F.col("id").alias(end), F.col("component").alias("label"))
        links = links.join(label, end).withColumn(end, F.col("label")).drop("label")
    joined = connected_components(stored(links, "component-links"))
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("label"))
    merged = components.join(joined, "component", "left").select("id", F.coalesce("label", "component").alias("component"))
    return stored(merged, "near-components")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that near-duplicate links connect, directly or through others.

    Two documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75. docs needs doc_id and text; further columns are
    ignored. Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether that is the document itself), one row per row of docs.
    A text without words, or null, has no shingles and stands alone. Rows that
    share a doc_id but not the text may take part in each other's links. A row without doc_id stands alone and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(_sketched(docs), "sketches")
    filled = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("key1", "key2", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min_by("sketch", "doc_id").alias("sketch")
    )
    classes = stored(classes, "shingle-sets")
    sets = classes.select("id", "sketch")
    members = _members(sets)
    components = members.select("id", F.col("id").alias("component")).distinct()
    links = _confirmed(_nearest_pairs(_whole_buckets(members, sets)), docs)
    while not links.isEmpty():
        components = _merged(components, links)
        links = _confirmed(_nearest_pairs(_open_buckets(members, sets, components)), docs)
    components = _merged(components, _remaining_links(_open_buckets(members, sets, components), docs))
    grouped = classes.join(components, "id", "left").select(
        "key1", "key2", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    alone = F.col("n_shingles") == 0
    component = F.when(~alone & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    found = sketched.drop("sketch").join(stored(grouped, "near-groups"), ["key1", "key2", "n_shingles"], "left")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
