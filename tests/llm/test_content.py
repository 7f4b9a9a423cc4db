import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sparsvm.llm.decontaminate import find_passages, near_passages
from sparsvm.llm.html_text import extract_text, main_text
from sparsvm.llm.quality import LinearScorer, learn, score_quality, votes
from sparsvm.llm.toxicity import BUCKETS, Round, ToxicityModel, _packed, _train_group, held_out, score_texts, train
from tests.llm.samples import ascii_lower, odd_texts, sentence, table


def test_passages_equal_a_search_for_every_window(spark):
    rng = random.Random(4)
    items = [sentence(rng, 25), sentence(rng, 10), sentence(rng, 3), "the of the of the of the of the of the of", "", None]
    words = items[0].split()
    texts = odd_texts() + [
        f"{sentence(rng, 9)} {items[0].upper() if items[0].isascii() else items[0]}!", " ".join(words[5:15]), " ".join(words[5:14]),
        f"x {items[2]}, {items[2]}", "of the of " * 9, f"{' '.join(words[:12])} gap {' '.join(words[12:])}",
    ]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(0, items[0])], "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for i, t in enumerate(items):
        w = split(ascii_lower(t or ""))
        for s in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[s : s + 10]), set()).add(str(i))
    found = {r.doc_id: r for r in find_passages(table(spark, texts), bench).collect()}
    for i, t in enumerate(texts, 1):
        w, hit, ids = split(ascii_lower(t or "")), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in windows:
                    hit.update(range(s, s + n))
                    ids |= windows[tuple(w[s : s + n])]
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids, found[i].contaminated) == (len(w), len(hit), sorted(ids), bool(hit))
    assert find_passages(table(spark, texts), bench.limit(0)).where("contaminated").count() == 0


def test_near_passages_allow_words_in_between(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [item, item.replace(" ", " and ", 3), " ".join(f"{w} {'x ' * 40}" for w in item.split()), "nothing here"]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in near_passages(table(spark, texts), bench).collect()} == {1, 2}
    found = find_passages(table(spark, texts), bench, slack=5).orderBy("doc_id").collect()
    assert [(r.item_ids, r.near_item_ids) for r in found] == [(["7"], ["7"]), ([], ["7"]), ([], []), ([], [])]


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><div id=menu><a href=x>Home</a></div>"
        "<div class='side-bar sidebar'>Some long text at the side of the article</div><div class=post><h1>Title</h1>"
        "<p>A long  paragraph &eacute;\n of text, with <a href=y>a link</a>.<p>Short.<script>var a='</p>'</script></div>"
        "<div class=comments><p>A reader writes at length about this article here.</p></div><form>Subscribe</form>"
        "<div class='cookie-notice'>We use cookies</div><footer>&copy;</footer></body></html>"
    )
    want = "Title\nA long paragraph é of text, with a link.\nShort."
    assert main_text(page) == want
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "plain", "<p>a<p>b")] == ["", "", "", "plain", "a\nb"]
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "y")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, "u", want), (2, None, "")]
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_main_text_survives_layout_names_around_the_article():
    story = "<h1>Title</h1>" + "<p>A paragraph of the story, long enough to count.</p>" * 4
    want = "\n".join(["Title"] + ["A paragraph of the story, long enough to count."] * 4)
    remarks = "<p>A reader writes at length about this story here.</p>" * 12
    cards = "<div class=related-posts>" + "<article><a href=x>Next</a></article>" * 3 + "</div>"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{story}</article><div class=sidebar>Aside</div></div>",
        f"<div class='content has-sidebar'>{story}</div><div class='widget ad'>Buy this</div>",
        f"<div class=widget>{story}</div>",
        f"<div class='content has-sidebar'>{story}</div><div id=comments class=comments-area>{remarks}</div>",
        f"<div class='site comments-open'><main>{story}{cards}</main></div><div class=comments>{remarks}</div>",
        f"<article class='post comments-open'>{story.replace('<h1>', '<div class=article-header><h1>').replace('</h1>', '</h1></div>')}</article>",
        f"<div class=post><header class=entry-header><h1>Title</h1></header>{story[14:]}</div>",
        f"<article>{story}</article><ol id=comments><li><article class=comment-body>{remarks}</article></ol>",
    ):
        assert main_text(f"<body><nav>Home</nav>{page}<footer>End</footer></body>") == want, page
    assert main_text("<div class=ad>An advert longer than the article</div><article><p>Short.</article>") == "Short."


def test_main_text_keeps_all_parts_of_a_split_article():
    parts = [[f"Part {k} goes on with paragraph {i} of the story." for i in range(4)] for k in range(2)]
    page = "".join(f"<article>{''.join(f'<p>{p}</p>' for p in part)}</article>" for part in parts)
    links = "<div>" + "<p><a href=x>Elsewhere</a></p>" * 9 + "</div>"
    assert main_text(f"<body>{page}{links}</body>") == "\n".join(sum(parts, []))


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts with made-up insults in two languages' worth of word forms, and their labels."""
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        words, bad = sentence(rng, rng.randint(5, 60)).split(), i % 4 == 0
        for _ in range(3 * bad):
            words[rng.randrange(len(words))] = rng.choice(["grumblat", "snork" + rng.choice(["", "ed", "ing", "ling"])])
        texts.append(" ".join(words))
        labels.append((i + 1, int(bad)))
    return table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_is_learnt_and_holds_for_other_texts(spark, labelled):
    docs, labels = labelled
    rows = score_texts(docs, train(docs, labels)).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    spared = rows.where(held_out(F.col("doc_id"))).collect()
    assert len(spared) > 50
    assert sum((r.score >= 0.5) == bool(r.label) for r in spared) / len(spared) > 0.95


def test_toxicity_is_learnt_from_every_label(spark):
    """The made-up insult stands only in the texts whose doc_ids come last by hash."""
    ids = [r.id for r in spark.range(12_000).orderBy(F.xxhash64("id")).collect()]
    rng = random.Random(8)
    rows = [(i, sentence(rng, 6) + " grumblat" * (n >= 8_500), "en", int(n >= 8_500)) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()
    scored = score_texts(docs, train(docs.drop("toxic"), docs.select("doc_id", "toxic"))).join(docs.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    spared = scored.where(held_out(F.col("doc_id")))
    assert spared.where((F.col("score") >= 0.5) != (F.col("label") == 1)).count() < 0.01 * spared.count()


def test_toxicity_with_odd_rows_and_without_labels(spark, labelled):
    docs, labels = labelled
    odd = table(spark, odd_texts())
    scored = score_texts(odd, train(docs, labels)).collect()
    assert len(scored) == odd.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_texts(odd, train(docs, labels.limit(0))).collect()} == {0.0}
    assert {r.score for r in score_texts(odd, train(docs, labels.where("toxic = 1"))).collect()} == {1.0}


def test_quality_is_told_without_labels(spark):
    rng = random.Random(6)
    faults = [lambda w: f"{w}$$$", str.upper, lambda w: "same"]
    texts = []
    for i in range(300):
        plain = sentence(rng, 60).lower().split()
        wrong = faults[i // 10 % 3] if i % 10 == 0 else None
        texts.append(" ".join(map(wrong, plain)) if wrong else ". ".join(" ".join(plain[k : k + 8]).capitalize() for k in range(0, 60, 8)))
    docs = table(spark, texts)
    found = {r.doc_id - 1: r.kept for r in score_quality(docs, learn(docs, votes(docs))).collect()}
    assert sum(found[i] == (i % 10 != 0) for i in found) / len(found) > 0.95
    odd = table(spark, odd_texts())
    assert score_quality(odd, learn(odd, votes(odd))).count() == odd.count()
    assert score_quality(odd, learn(odd.limit(0), votes(odd.limit(0)))).count() == odd.count()


def test_quality_sees_all_of_a_text_without_white_space(spark):
    texts = ["漢字" * 20 + end * 200 for end in ("文章", "$%")] * 10
    scorer = LinearScorer()
    scorer.fit(texts, np.array([1.0, 0.0] * 10))
    found = {r.doc_id: r.kept for r in score_quality(table(spark, texts[:2]), scorer).collect()}
    assert found == {1: True, 2: False}


def test_a_closed_icon_hides_nothing():
    page = '<body><article><svg class="icon"/><h1>Title</h1><p>One two.</p><math/><svg><path d="M0"/><text>no</text></svg><p>Three.</p></article>'
    assert main_text(page) == "Title\nOne two.\nThree."


def test_deeply_nested_pages():
    depth = 40_000
    assert main_text("<body>" + "<div>" * depth + "<p>Far down.</p>" + "</div>" * depth) == "Far down."


def test_a_group_of_texts_trains_from_small_pieces_in_any_order():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["good", "kind", "bad", "vile"], k=100_000)) for _ in range(12)]
    batch = pa.RecordBatch.from_pydict({
        "part": pa.array([3] * 12, pa.int32()), "doc_id": list(range(12)), "toxic": pa.array([0, 1] * 6, pa.int32()), "text": texts})
    pieces = [Row(**row) for packed in _packed([batch]) for row in packed.to_pylist()]
    assert [p.at for p in pieces] == [0, 1, 2] and {p.part for p in pieces} == {3}
    assert max(len(p.block) for p in pieces) < 2_500_000

    def trained(given):
        model = ToxicityModel()
        start = Round(model, [np.full_like(x, 1e-2) for x in [model.embedding, *model.dense()]], np.zeros(BUCKETS, bool), (1.0, 1.0), 1)
        return np.concatenate([x.ravel() for _, x in _train_group(given, start)])

    assert np.array_equal(trained(pieces), trained(pieces[::-1]))
    assert not list(_train_group([], None))
