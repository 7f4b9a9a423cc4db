import random

from sparsvm.llm import repeats
from sparsvm.llm.repeats import SuffixAutomaton, drop_repeated_passages
from tests.llm.samples import odd_texts, sentence, table


def _expected(texts, window):
    seen, rows = set(), []
    for text in texts:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        rows.append((len(words), len(gone), left))
    return rows


def _texts():
    """Made-up texts with copies, shared passages, runs of one word and passages that overlap."""
    rng = random.Random(4)
    passage, page = sentence(rng, 30), sentence(rng, 90).split()
    texts = [*odd_texts(), "na " * 70, "na " * 25, sentence(rng, 19), " ".join(page), passage, passage + "\n" + passage]
    texts += [f"{sentence(rng, rng.randint(0, 30))} {passage}\t{sentence(rng, rng.randint(0, 30))}" for _ in range(12)]
    for _ in range(8):
        begin = rng.randrange(60)
        texts.append(" ".join(page[begin : begin + 30] + page[:begin]))
    return texts


def test_repeated_passages_equal_a_search_for_every_window(spark, monkeypatch):
    texts = _texts()
    for crowded in (repeats.CROWDED, 3):  # where anchors are crowded, windows go one by one
        monkeypatch.setattr(repeats, "CROWDED", crowded)
        rows = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(table(spark, texts)).collect()}
        assert [rows[i] for i in range(1, len(texts) + 1)] == _expected(texts, 20)


def test_windows_may_be_shorter_than_an_anchor(spark):
    texts = ["a b c d", "x b c d y", "c d", "a b c d"]
    rows = sorted(drop_repeated_passages(table(spark, texts), window=3).collect())
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == _expected(texts, 3)


def test_passages_of_rows_without_or_with_the_same_id(spark):
    text = " ".join(map(str, range(25)))
    rows = [(None, text), (1, text), (1, text), (2, text), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert found == [(0, 25, 0), (1, 25, 0), (1, 25, 0), (2, 0, 0), (2, 25, 25)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_automaton_gives_matching_statistics():
    rng = random.Random(5)
    for _ in range(60):
        automaton, known = SuffixAutomaton(), []
        for _ in range(4):
            words = rng.choices("abc", k=rng.randint(0, 12))
            runs = {tuple(k[i:j]) for k in known for i in range(len(k)) for j in range(i + 1, len(k) + 1)}
            want = [max([n for n in range(1, i + 2) if tuple(words[i + 1 - n : i + 1]) in runs], default=0) for i in range(len(words))]
            assert automaton.matches(words) == want
            automaton.add(words)
            known.append(words)
