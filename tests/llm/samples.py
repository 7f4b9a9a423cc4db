"""Small corpora for tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, kept string, pos int"


def table(spark, texts, first_id=1):
    """A documents table with columns whose names operators use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), "x", "y", 0) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, n):
    parts = ["ba", "Ke", "lo", "mi", "ru", "ta", "vé", "zo", "shi", "nö"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def odd_texts(seed=0):
    """Nulls, empty and blank texts, repeats, one very long text and ordinary ones."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randint(1, 60)) for _ in range(12)]
    return [None, "", " \n\t", "x", *plain, plain[0], plain[0].upper(), plain[1], sentence(rng, 30000), "\x1c a \x85b  c"]


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
