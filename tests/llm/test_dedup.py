import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sparsvm.llm.exact_dedup import drop_copies, label_copies
from sparsvm.llm.line_dedup import drop_shared_lines
from sparsvm.llm.near_dedup import COORDINATES, Shingler, near_duplicates, sketches
from tests.llm.samples import ascii_lower, odd_texts, sentence, table


def test_shared_lines_stay_only_in_the_last_document(spark):
    rng = random.Random(1)
    shared, rare = sentence(rng, 20), sentence(rng, 20)
    texts = [f"{sentence(rng, 3)}\n  {shared}\t\n{i}\n{shared.upper() if shared.isascii() else shared}" for i in range(5)]
    texts += [f"{rare}\nx"] * 4 + ["short\n"] * 6 + odd_texts()
    rows = {r.doc_id: r for r in drop_shared_lines(table(spark, texts)).collect()}
    held = defaultdict(set)
    for i, t in enumerate(texts, 1):
        for line in (t or "").split("\n"):
            held[ascii_lower(line.strip(" \t\n\x0b\x0c\r"))].add(i)
    for i, t in enumerate(texts, 1):
        lines = (t or "").split("\n")
        keys = [ascii_lower(x.strip(" \t\n\x0b\x0c\r")) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 40 or len(held[k]) < 5 or max(held[k]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(r.n_dropped for r in rows.values()) == 8


def test_rows_with_the_same_or_no_id_keep_their_own_lines(spark):
    line = "a line that is long enough to be counted here"
    rows = [(1, f"{line}\na"), (1, f"b\n{line}"), (None, line), (2, line), (3, line), (4, line), (5, line)]
    found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, line), (1, "a"), (1, "b"), (2, ""), (3, ""), (4, ""), (5, line)]


def test_copies_are_labelled_and_dropped(spark):
    texts = odd_texts()
    docs = table(spark, texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[ascii_lower(t or "")].append(i)
    for words in (2, 1 << 22):  # a crowded filter only shuffles more
        found = {r.doc_id: r for r in label_copies(docs, words).collect()}
        for text, ids in groups.items():
            for i in ids:
                want = (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == want
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_copies_without_ids_and_in_empty_tables(spark):
    rows = [(None, "a"), (None, "A"), (3, "a"), (3, "a"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in label_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 3, 4, False), (0, 3, 4, False), (3, 3, 4, True), (3, 3, 4, True)]
    empty = docs.limit(0)
    assert label_copies(empty).count() == drop_copies(empty).count() == drop_shared_lines(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def test_dropping_copies_keeps_columns_with_any_name(spark):
    rows = [(1, "a b", "x", 1, 5), (2, "A b", "y", 2, 6), (3, None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest string, _keep int, _word0 int")
    assert sorted(map(tuple, drop_copies(docs).collect())) == rows[1:]


def test_equal_coordinates_estimate_similarity():
    rng = random.Random(2)
    words = sentence(rng, 900).split()
    sets = Shingler().sets([" ".join(words[:600]), " ".join(words[100:700]), "one two", "one two", ""])
    found = sketches(sets)
    true = len(set(sets[0]) & set(sets[1])) / len(set(sets[0]) | set(sets[1]))
    assert abs((found[0] == found[1]).sum() / COORDINATES - true) < 0.2
    assert (found[2] == found[3]).all() and (found[0] != found[2]).sum() > COORDINATES - 5


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(6):  # chains of ever more changed copies
        words = sentence(rng, 80).split()
        for _ in range(8):
            words[rng.randrange(80)] = "new"
            texts.append(" ".join(words))
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: group.index(g) + 1 for g in group}
    for r in near_duplicates(table(spark, texts)).collect():
        want = first[group[r.doc_id - 1]]
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id - 1]), want, want == r.doc_id)


def test_near_duplicates_without_id_stand_alone(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "A B\tc")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, 0, True), (1, 1, True), (2, 1, False)]
