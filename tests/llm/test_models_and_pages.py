"""Toxicity, page text, nearest neighbours, source mix and the whole pipeline."""

from __future__ import annotations

import time
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tapsettle.llm import toxicity
from tapsettle.llm.html_text import main_text, with_main_text
from tapsettle.llm.mixture import BLOCK_WORDS, drawn_blocks, mix_sources, permuted, with_targets
from tapsettle.llm.toxicity import ToxicityModel, document_toxicity, fit, toxic_sentences, with_toxicity
from tapsettle.llm.vantage import nearest
from tests.llm.rows import DOCS, no_docs, odd_docs


def made_up_bags(count: int, seed: int):
    """Made-up documents of nonsense words; "gronk" and its forms stand for insults."""
    draw = Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(count):
        lines = [" ".join(draw.choices(words, k=8)) for _ in range(draw.randint(1, 12))]
        if i % 6 == 0:
            lines[draw.randrange(len(lines))] += f" gronk{draw.choice(['', 'er', 'ish', 'ed'])} you"
        texts.append(". ".join(lines))
        labels.append(int(i % 6 == 0))
    return texts, labels


def test_toxicity_generalises_and_finds_the_sentence(spark):
    model = fit(*made_up_bags(400, 1))
    texts, labels = made_up_bags(300, 2)
    assert [int(model.score(t) >= toxicity.THRESHOLD) for t in texts] == labels
    docs = spark.createDataFrame([(1, "w1 w2 w3. gronkest you w4. w5 w6"), (2, None)], "doc_id long, text string")
    assert [r["sentence"] for r in toxic_sentences(docs, model).collect()] == ["gronkest you w4"]


def test_scores_are_a_plain_noisy_or_over_sentences():
    draw = np.random.default_rng(4)
    model = ToxicityModel(draw.normal(0, 0.7, toxicity.BUCKETS), -2.0)
    parts = [["one", "two", "two"], ["three"], ["one", "two", "two"], ["four", "five", "six", "one"]]
    for count in range(1, 5):
        clean = 1.0
        for words in parts[:count]:
            evidence = sum(model.weights[f] for w in set(words) for f in toxicity.word_features(w))
            clean *= 1 - 1 / (1 + np.exp(-(evidence - 2.0)))
        assert model.score(". ".join(map(" ".join, parts[:count]))) == pytest.approx(1 - clean)


def test_held_out_documents_are_classified(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    found = document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.95


def test_toxicity_without_labels_or_texts(spark):
    model = fit([], [])
    assert isinstance(model, ToxicityModel) and 0 <= model.score("any words") <= 0.01
    assert with_toxicity(odd_docs(spark), model).count() == 9
    assert with_toxicity(no_docs(spark), model).count() == 0


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body>
      <header>Site name</header><nav><ul><li><a href=/a>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div><!-- <p>no</p> -->
      <div id=content><h1>Heading</h1><p>First &amp; <b>bold</b>
      text, with commas, and more of it.<p>Second&nbsp;paragraph<br>goes on, 1 < 2, until here.</div>
      <div><a href=x>More</a> <a href=y>links</a></div>
      <section class="comments"><p>I disagree, strongly, with all of this.</p></section>
      <form>Sign up <input></form><footer>Imprint</footer><script>var a = "<p>x</p>";</script></body></html>"""
    assert main_text(page) == (
        "Heading\n\nFirst & bold text, with commas, and more of it.\n\nSecond paragraph goes on, 1 < 2, until here."
    )
    assert main_text(None) == main_text("") == main_text("<p></p>") == main_text("<nav>a</nav>") == ""
    assert main_text("plain text") == "plain text"


def test_main_text_keeps_all_parts_of_an_article():
    prose = "Some words of an ordinary sentence, and then a few more of them. " * 3
    code = "<pre>" + "f(a, b); g[c]: d.e; " * 300 + "</pre>"
    items = "".join(f"<li>item {i}</li>" for i in range(40))
    parts = f"<h2><a href='#x'>Linked heading</a></h2>{f'<p>{prose}</p>' * 60}{code}<h3>Next</h3><table><tr><td>cell</table><ul>{items}</ul>"
    for page in (f"<article>{parts}</article>", f"<div>{parts}</div>", f"<body>{parts}<p>{prose}</body>"):
        lines = main_text(f"<div><ul><li><a href=/>Home</a></ul></div>{page}<div>All rights reserved</div>").split("\n\n")
        assert lines[0] == "Linked heading" and lines.count(prose.strip()) >= 60
        assert {"Next", "cell", "item 0", "item 39"} <= set(lines) and any(line.startswith("f(a, b)") for line in lines)
        assert not {"Home", "All rights reserved"} & set(lines)


def test_wrappers_named_like_asides_keep_the_article():
    body = "<h1>Title</h1><p>A first paragraph, long enough.</p><p>And a second one, too.</p>"
    rest = "<div class='site-footer'>Imprint, and so on.</div><section id=comments><p>I disagree, strongly.</p></section>"
    for start, end in (
        ("<div class='content has-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"),
        ("<form id=aspnetForm>", "</form>"), ("<div class=sidebar><main>", "</main></div>"), ("<article><form>", "</form></article>"),
    ):
        for page in (start + body + end + rest, start + body + rest + end):
            assert main_text(page) == "Title\n\nA first paragraph, long enough.\n\nAnd a second one, too.", page


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<p>x</p>")], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in with_main_text(pages).collect()) == [0, 1]


@pytest.mark.parametrize("spread", [1.0, 0.0])
def test_nearest_is_exact_at_exactness_one(spark, spread):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(900, 8)) * draw.uniform(1, 1 + spread, size=(900, 1))
    points[100:400] = points[100]  # copies tie
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (None, [1.0] * 8), (2080, [])]
    found = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), k=7, exactness=1.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    score = np.einsum("qd,pd->qp", points[::20], points)
    for q, line in zip(range(0, 900, 20), score):
        line[q] = -np.inf
        assert got[q] == np.lexsort((np.arange(900), -line))[:7].tolist()
    assert set(got) == set(range(0, 900, 20))


def test_relaxed_search_finds_nine_in_ten_of_the_nearest(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(30, 32))
    points = centres[draw.integers(30, size=4000)] + draw.normal(scale=0.4, size=(4000, 32))
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest(table, k=20).collect()}
    score = points[::20] @ points.T
    score[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = {(q * 20, int(v)) for q, line in enumerate(score) for v in np.argsort(-line)[:20]}
    assert len(found) == 4000 and len(found & best) >= 0.9 * len(best)


def test_repeated_ids_and_clashing_columns_do_not_disturb_the_search(spark):
    rows = [(0, [1.0, 0.0], "a", 1), (1, [0.9, 0.1], "b", 2), (1, [0.9, 0.1], "b", 2), (2, [0.1, 0.9], None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string, rank int")
    found = sorted((r["rank"], r["vec_id"]) for r in nearest(table, k=2).collect() if r["query_id"] == 0)
    assert found == [(1, 1), (2, 2)]


def test_nearest_of_nothing(spark):
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def plain_targets(sizes, weights):
    """Raise everyone's share together; whoever reaches three times its size stops there."""
    targets, left, growing = [0.0] * len(sizes), float(sum(sizes)), {i for i, s in enumerate(sizes) if s}
    while growing and left > 1e-9:
        room = min((3 * sizes[i] - targets[i]) / weights[i] for i in growing)
        step = min(room, left / sum(weights[i] for i in growing))
        for i in growing:
            targets[i] += step * weights[i]
        left -= step * sum(weights[i] for i in growing)
        growing = {i for i in growing if 3 * sizes[i] - targets[i] > 1e-9}
    return targets


def test_targets_stop_at_three_times_the_size(spark):
    draw = Random(8)
    tables = [[100, 100, 100], [10, 100, 100], [0, 0], [], [10**i for i in range(9)]]
    tables += [[draw.choice((0, 1, 7, 90, 5000)) for _ in range(draw.randint(1, 12))] for _ in range(4)]
    for sizes in tables:
        weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
        rows = list(zip(range(len(sizes)), sizes, weights))
        found = with_targets(spark.createDataFrame(rows, "source_no long, source_size long, weight double")).orderBy("source_no").collect()
        assert [r["target"] for r in found] == pytest.approx(plain_targets(sizes, weights))


def test_shards_are_random_draws_that_add_up_to_the_targets(spark):
    rows = [(0, 640_000, 1_280_000.0), (1, 640_000, 320_000.0), (2, 64, 192.0)]
    sources = spark.createDataFrame(rows, "source_no long, source_size long, target double")
    mix = drawn_blocks(sources, shard_slots=1000).toPandas()
    assert mix.groupby("source_no").size().tolist() == [20_000, 5_000, 3]
    # Every block is taken as often as any other of its source, give or take once.
    assert set(mix[mix["source_no"] == 0].groupby("block").size()) == {2}
    assert set(mix[mix["source_no"] == 1].groupby("block").size()) == {1}
    assert mix["block"].max() < 640_000 / BLOCK_WORDS
    shares = mix.assign(first=mix["source_no"] == 0).groupby("shard")["first"].agg(["mean", "size"])
    assert len(shares) == 26 and shares["mean"].between(0.72, 0.88).all() and shares["size"].between(800, 1130).all()
    # A draw of about 1,000 slots with four in five from one source spreads by 0.0126.
    assert 0.006 < shares["mean"].std() < 0.022


def test_permutation_takes_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    draw = Random(5)
    rows = [(i, "w " * draw.randint(1, 400), "en", draw.choice("aaaabcd"), 0, "", "", "") for i in range(800)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert len(mixed) == 800 and (mixed["taken"] <= 3 * mixed["size"]).all()
    mixed["source"] = [r[3] for r in rows]
    by = mixed.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["taken"] / by["target"] - 1) < 0.03).all()
    again = mix_sources(docs.repartition(5)).toPandas().sort_values("doc_id", ignore_index=True)
    assert again["taken"].equals(mixed["taken"])


def test_mix_of_very_many_sources(spark):
    docs = spark.range(100_100).selectExpr("id AS doc_id", "'a few words' AS text", "concat('site', id) AS source")
    mixed = mix_sources(docs).selectExpr("count(*) AS n", "sum(taken) AS taken", "sum(target) AS target").first()
    assert mixed["n"] == 100_100 and abs(mixed["taken"] / mixed["target"] - 1) < 0.03


def test_mix_of_odd_rows(spark):
    rows = mix_sources(odd_docs(spark)).collect()
    assert len(rows) == 9 and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert mix_sources(no_docs(spark)).count() == 0


def test_pipeline_stages_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for docs in (odd_docs(spark), no_docs(spark)):
        for _, stage in corpus_pipeline.STAGES:
            before = docs.columns
            docs = stage(spark, docs, root)
            if stage is not corpus_pipeline.encode:
                assert docs.columns == before


def test_exact_copies_and_repeated_rows_leave_one_document(spark, data_dir):
    kept = corpus_pipeline.drop_exact_copies(spark, odd_docs(spark), f"{data_dir}/sf0.001")
    # The row without id has the text of document 2, so it goes; 3 and 4 are as empty as 5.
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [2, 5, 6, 8]


def test_texts_under_one_id_are_judged_apart(spark, data_dir):
    alone, shared = "a text that only one row has at all", "this text stands under two ids at once"
    rows = [(1, shared), (5, alone), (5, shared), (None, alone), (None, "nobody gave this one an id"), (7, None), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [(1, shared), (5, alone), (7, None), (None, "nobody gave this one an id")]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        found = stage(spark, docs, data_dir).select("doc_id", "text").distinct().collect()
        assert sorted(map(tuple, found), key=str) == sorted(left, key=str)
    assert corpus_pipeline.drop_exact_copies(spark, docs, data_dir).count() == 4


def test_mix_keeps_documents_without_id(spark, data_dir):
    docs = spark.createDataFrame([(None, f"words of row {i} " * 40, "a") for i in range(20)], "doc_id long, text string, source string")
    assert corpus_pipeline.mix(spark, docs, data_dir).select("text").distinct().count() == 20


def test_insults_that_others_explain_keep_their_weight():
    # Made-up insults: "zonk" always stands with others that already explain the label.
    draw, plain = Random(3), [f"w{i}" for i in range(300)]
    texts = [". ".join(" ".join(draw.choices(plain, k=6)) for _ in range(10)) for _ in range(400)]
    labels = [int(i % 6 == 0) for i in range(400)]
    texts = [t + ". zonk. blorf drelb. blorf" * y for t, y in zip(texts, labels)]
    assert fit(texts, labels).weights[toxicity.word_features("zonk")].sum() > 1


def test_training_reads_an_id_repeated_many_times_once(spark):
    texts, labels = made_up_bags(60, 4)
    rows = [(i, t, y) for i, (t, y) in enumerate(zip(texts, labels))]
    once = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    often = spark.createDataFrame(rows + rows[:1] * 500, "doc_id long, text string, toxic int")
    assert np.array_equal(toxicity.train(once).weights, toxicity.train(often).weights)


SENTENCES = "Long sentences, with marks, make up an article. " * 4


@pytest.mark.parametrize("page", [
    "<svg class='icon'/><p>{}</p>", "<svg-icon></svg-icon><p>{}</p>", "<select-box></select-box><p>{}</p>",
    "<div title='The hidden life of trees'><p>{}</p></div>", "<div class='mt-4 hidden md:block'><p>{}</p></div>",
    "<div data-style='display:none'><p>{}</p></div>", "<select><p>{}</p>", "<p>{}</p><script>var a = 1;", "<p>{}</p><!-- never closed",
    "<svg><title>Icon</title><path d='M0'/></svg><p>{}</p>", "<div hidden><p>Not shown, at all.</p></div><p>{}</p>",
])
def test_articles_stay_whole(page):
    assert main_text(page.format(SENTENCES)) == SENTENCES.strip()


def test_odd_pages(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    rows = [(1, "u", f"<p>{SENTENCES}</p>", "x", "x"), (1, "u", f"<p>{SENTENCES}</p>", "x", "x"), (2, None, None, None, None),
            (None, "u", "", "x", "x"), (3, "u", f"<p>{SENTENCES}</p>" * 5000, "x", "x")]
    found = with_main_text(spark.createDataFrame(rows, schema)).collect()
    size = len(SENTENCES.strip())
    assert sorted(r["n_chars"] for r in found) == [0, 0, size, size, 5000 * (size + 2) - 2]
    assert with_main_text(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("page", ["<a " * 50_000, f"<p>{SENTENCES}</p>" + "<a " * 50_000, "<select>" * 20_000, "<div>" * 3000])
def test_broken_pages_take_little_time(page):
    began = time.monotonic()
    main_text(page)
    assert time.monotonic() - began < 5
