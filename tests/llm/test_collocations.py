import random
import re
from collections import Counter

from sparsvm.llm.collocations import collocations
from tests.llm.samples import odd_texts


def _expected(rows, min_count, most):
    """The same from a count of every phrase."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    inside = {
        (lang, phrase[i:j]) for (lang, phrase), a in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
        if j - i < len(phrase) and a >= counts[lang, phrase[i:j]]
    }
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            sides = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, b" ".join(p), left, right))
    return {
        (lang, i, p.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in found.items() for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)
    }


def test_collocations_equal_a_count_of_every_phrase(spark):
    """Made-up texts from few words, so that phrases of all lengths are frequent and scores tie."""
    rng = random.Random(6)
    words = ["new", "York", "YORK", "la", "né", "x\x1cy", "city,", "hall.", "of\n", "the\t"]
    rows = [(lang, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for lang in ("en", "fr", None, "und", "") for _ in range(40)]
    rows += [("en", "in spite of this")] * 9 + [("en", t) for t in odd_texts()]
    rows = [(lang, text) for lang, text in rows if lang != ""]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string")
    for most in (2000, 7):
        found = [tuple(r) for r in collocations(docs, min_count=6, most=most).collect()]
        assert len(found) == len(set(found)) and set(found) == _expected(rows, 6, most)
    assert ("en", "in spite of this") in {(r[0], r[2]) for r in collocations(docs, min_count=9).collect()}
    assert collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from sparsvm.llm.collocations import _score

    rng = random.Random(7)
    rows = [(rng.randrange(10**13), rng.randrange(10**17), rng.randrange(10**12, 10**13), rng.randrange(10**12, 10**13)) for _ in range(50)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").select(_score(*map(F.col, "anlr"))).collect()
    assert [r[0] for r in found] == [1000 * a * n // (l * r) for a, n, l, r in rows]
