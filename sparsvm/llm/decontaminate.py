"""Find passages of benchmark items in documents through a positional index.

The index holds postings (document, position) of benchmark terms. It is written once
and serves term counts, exact matches and proximity matches. A passage needs
only the postings of its rarest terms: moved back by their places in the item they
must name the same spot. The words at such spots are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsvm.llm.common import ascii_lower, read_table, stored
from sparsvm.session import broadcast_if_small

# ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM_BYTES = 64  # memory of one term in a broadcast hash table


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash (telling apart rows that share a doc_id) and lower-cased text."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), ascii_lower(F.col("text")).alias("text"))


def _terms(docs: DataFrame) -> DataFrame:
    words = docs.select("doc_id", "text_hash", F.posexplode(words_of(F.col("text"))).alias("pos", "word"))
    return words.select("doc_id", "text_hash", "pos", F.xxhash64("word").alias("term"))


def _index(items: DataFrame, docs: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Benchmark items, and the postings of their terms in docs: doc_id, text_hash, pos, term.

    Items have their words and, for each window, the places of its two rarest terms.
    Rarity is a term's number of occurrences in all of docs.
    """
    lowered = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    words = lowered.select(
        F.monotonically_increasing_id().alias("item_no"), "item_id", words_of(ascii_lower(F.col("text"))).alias("words")
    )
    words = stored(words.where(F.size("words") > 0), "benchmark-words")
    places = words.select("item_no", F.posexplode("words").alias("place", "word"))
    places = places.select("item_no", "place", F.xxhash64("word").alias("term"))
    known = stored(places.select("term").distinct(), "benchmark-terms")
    postings = stored(_terms(docs).join(broadcast_if_small(known, known.count(), TERM_BYTES), "term"), "benchmark-postings")
    counts = postings.groupBy("term").count()
    ranked = (
        places.join(counts, "term", "left")
        .groupBy("item_no")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("n"), "term"))).alias("terms"))
    )
    length = F.least(F.lit(window), F.size("words"))

    def rarest(start: Column) -> Column:
        inside = F.transform(F.slice("terms", start + 1, F.col("length")), lambda t: F.struct(t.n, t.place))
        order = F.array_sort(inside)
        first = F.get(order, F.lit(0)).place
        return F.struct(first.alias("a"), F.coalesce(F.get(order, F.lit(1)).place, first).alias("b"))

    pairs = F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("words") - F.col("length")), rarest))
    found = words.join(ranked, "item_no").withColumn("length", length).withColumn("pairs", pairs)
    return stored(found, "benchmark-items"), postings


def _aligned(postings: DataFrame, items: DataFrame, slack: int) -> DataFrame:
    """Spots where both rarest terms of some window occur: doc_id, text_hash, item_no, spot.

    A spot is the document position of the item's first word. With slack 0 the terms
    stand exactly as far apart as in the item. Otherwise spots are overlapping
    stretches of 2 * slack positions.
    """
    places = F.array_distinct(F.flatten(F.array(F.col("pairs.a"), F.col("pairs.b"))))
    anchors = items.select("item_no", "terms", F.explode(places).alias("place"))
    anchors = anchors.select("item_no", "place", F.get("terms", F.col("place")).term.alias("term"))
    anchors = stored(anchors, "benchmark-anchors")
    postings = postings.join(broadcast_if_small(anchors, anchors.count(), TERM_BYTES), "term")
    start = F.col("pos") - F.col("place")
    if slack:
        stretch = F.floor(start / slack)
        start = F.explode(F.array(stretch - 1, stretch))
    spots = postings.select("doc_id", "text_hash", "item_no", "place", start.alias("spot"))
    spots = spots.groupBy("doc_id", "text_hash", "item_no", "spot").agg(F.collect_set("place").alias("places"))
    both = F.exists("pairs", lambda p: F.array_contains("places", p.a) & F.array_contains("places", p.b))
    pairs = items.select("item_no", "pairs")
    return spots.join(pairs, "item_no").where(both).select("doc_id", "text_hash", "item_no", "spot")


def near_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """Proximity matches: documents that hold a window's two rarest terms near each other.

    Terms at most slack words away from their distance in the item are always found,
    terms 2 * slack or more away never. Returns distinct doc_id and item_id.
    """
    items, postings = _index(items, _documents(docs), window)
    near = _aligned(postings, items, slack).join(items.select("item_no", "item_id"), "item_no")
    return near.select("doc_id", "item_id").distinct()


def _occurrences(candidate: Column) -> Column:
    """The stretches [begin, end) of document words equal to a window at the candidate's spots."""
    length = candidate.length

    def at_spot(spot: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(candidate.words) - length),
            lambda s: (spot + s >= 0)
            & (F.slice("words", F.greatest(spot + s, F.lit(0)) + 1, length) == F.slice(candidate.words, s + 1, length)),
        )
        return F.transform(starts, lambda s: F.struct((spot + s).alias("begin"), (spot + s + length).alias("end")))

    return F.flatten(F.transform(candidate.spots, at_spot))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Mark the document words that stand in a passage of a benchmark item.

    A passage is window consecutive words of an item, or the whole item if it has
    fewer. docs needs doc_id and text, items needs item_id and text; further columns
    are ignored. Returns doc_id, n_words, n_hit (words inside any passage), item_ids
    (strings in ascending order) and contaminated, one row per row of docs. Null or
    empty texts and items have no words and match nothing. Items that share an
    item_id count once. With a slack, near_item_ids lists the proximity matches too, as
    near_passages finds them; exact matches are among them.
    """
    docs = _documents(docs)
    items, postings = _index(items, docs, window)
    spots = _aligned(postings, items, 0)
    if slack:
        near = _aligned(postings, items, slack).select("doc_id", "text_hash", "item_no").distinct()
        spots = spots.unionByName(near, allowMissingColumns=True)
    spots = spots.groupBy("doc_id", "text_hash", "item_no").agg(F.collect_list("spot").alias("spots"))
    # Only exact spots are compared word by word.
    words = F.when(F.size("spots") > 0, F.col("words")).otherwise(F.array().cast("array<string>")).alias("words")
    found = F.struct(F.col("item_id").cast("string").alias("item_id"), words, "length", "spots")
    candidates = (
        spots.join(items, "item_no").groupBy("doc_id", "text_hash").agg(F.collect_list(found).alias("candidates"))
    )
    candidates = stored(candidates, "benchmark-candidates")
    # With few candidates their words are sent to the documents, else both are shuffled.
    n_words = candidates.select(F.sum(F.size(F.flatten("candidates.words")) + F.size("candidates"))).first()[0] or 0
    candidates = broadcast_if_small(candidates, n_words, TERM_BYTES)
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    both = docs.alias("d").join(candidates.alias("c"), same, "left")
    both = both.select("d.doc_id", "c.candidates", words_of(F.col("d.text")).alias("words"))
    hits = F.transform("candidates", lambda c: F.struct(c.item_id.alias("item_id"), _occurrences(c).alias("at")))
    near_ids = F.coalesce(F.array_sort(F.array_distinct("candidates.item_id")), F.array().cast("array<string>"))
    both = both.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"), near_ids.alias("near_item_ids"))
    both = both.withColumn("hits", F.filter("hits", lambda h: F.size(h.at) > 0))
    covered = F.aggregate(
        F.array_sort(F.flatten("hits.at")),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen.end, x.end).alias("end"),
            (seen.n + F.greatest(F.lit(0), x.end - F.greatest(x.begin, seen.end))).alias("n"),
        ),
        lambda seen: seen.n.cast("long"),
    )
    ids = F.array_sort(F.array_distinct(F.col("hits.item_id")))
    found = both.select(
        "doc_id", "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("item_ids"),
        *(["near_item_ids"] if slack else []),
    )
    return found.withColumn("contaminated", F.col("n_hit") > 0)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages, exact and by proximity, in every document of the corpus."""
    found = find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), slack=5)
    ids = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), ids.alias("items_sha256"), "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
