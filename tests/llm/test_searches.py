"""Vector searches, page texts and document likelihoods, against brute force and hand-made pages."""

import math
import os
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fieldtrail.llm import curve_neighbours, inner_product, language_model, page_text


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors of different lengths, many equal ones, and some that take no part."""
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=8) * (1 + i % 5)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(i, rows[50][1]) for i in range(900, 1100)]
    bad = [(1100, None), (1200, []), (1300, [float("nan")] * 8), (1400, [None] * 8), (1500, [math.inf] * 8)]
    return spark.createDataFrame(rows + bad + [(1600, [0.0] * 8)], "vec_id long, embedding array<float>").repartition(4), dict(rows)


def test_largest_products_are_exact(vectors):
    table, rows = vectors
    rows = rows | {1600: [0.0] * 8}
    whole = {i: np.floor(1024 * np.array(v, float)) for i, v in rows.items()}
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, inner_product.search_products(table).collect())) == expected
    assert inner_product.search_products(table.limit(0)).count() == 0


def test_curves_find_the_nearest(vectors):
    table, rows = vectors
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows.items()}
    found = curve_neighbours.nearest_by_curves(table).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for q, part in found.groupby("query_id"):
        best = sorted((-round(float(units[q] @ v), 9), i) for i, v in units.items() if i != q)[:5]
        hits += len({i for _, i in best} & set(part.vec_id))
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
    assert set(found.query_id) == {i for i in units if i % 50 == 0}
    assert hits >= 0.9 * len(found)
    assert found[found.query_id == 1000].vec_id.tolist() == [50, 900, 901, 902, 903]


@pytest.mark.parametrize("copies", [0, 1500])
def test_curves_compare_few_vectors_where_they_form_clusters(spark, monkeypatch, copies):
    """Made-up clusters, once with a third of all rows nearly equal; other columns named like the search's own do no harm."""
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(90, 16))[rng.integers(0, 90, 4500)] + 0.1 * rng.normal(size=(4500, 16))
    rows[:copies] = rows[0] + 1e-4 * rng.normal(size=(copies, 16))
    table = spark.createDataFrame([(i, r, -1, "x") for i, r in enumerate(rows.tolist())], "vec_id long, embedding array<double>, id int, places string")
    chosen, fit = [], curve_neighbours.fit_windows

    def remember(asked, near, edges, recall):
        used, reach = fit(asked, near, edges, recall)
        chosen.append(used * (2 * reach + 1) / (edges.shape[1] + 1))
        return used, reach

    monkeypatch.setattr(curve_neighbours, "fit_windows", remember)
    found = curve_neighbours.nearest_by_curves(table).toPandas()
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    asked = np.arange(0, 4500, 50)
    near = units[asked] @ units.T
    near[np.arange(90), asked] = -2
    fifth = dict(zip(asked, np.sort(near, axis=1)[:, -5]))
    assert len(found) == 450 and not found.duplicated(["query_id", "vec_id"]).any()
    assert np.mean([s >= fifth[q] - 1e-12 for q, s in zip(found["query_id"], found["score"])]) >= 0.9
    assert chosen[0] < 0.25


def test_curves_without_vectors_or_queries(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(0, None)], [(0, [0.0, 0.0])], [(50, [1.0])], [(1, [1.0, 2.0]), (2, [1.0])], [(None, [1.0])]):
        assert curve_neighbours.nearest_by_curves(spark.createDataFrame(rows, schema)).collect() == []
    found = curve_neighbours.nearest_by_curves(spark.createDataFrame([(0, [1.0]), (1, [1.0, 1.0]), (2, [2.0])], schema)).collect()
    assert [(r.query_id, r["rank"], r.vec_id, round(r.score, 6)) for r in found] == [(0, 1, 2, 1.0), (0, 2, 1, 0.707107)]


def test_hilbert_curve_visits_each_cell_next_to_the_last():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_neighbours.hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_page_text(spark):
    """Hand-made pages: one with a marked article, two of one site without, and broken or missing ones."""
    marked = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav><article><h1>A &amp; B</h1>
      <p>One  <b>two</b><br>three<p>Four</p><script>x = "</p>"</script><div class="comments"><p>Nice!</p></div></article><footer>Foot</footer>"""
    plain = "<body><div>Our site</div><p>{}</p><div class='sidebar'>More</div><form>Name<input></form><p>Call us</p></body>"
    rows = [(1, "https://a.example/x", marked), (2, "http://b.example/n/1", plain.format("First story")), (3, "http://b.example/n/2", plain.format("Second story")),
            (4, None, None), (5, "", "just text &lt;here"), (6, "http://c.example", "<p>open <!-- never closed")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    texts = {1: "A & B\n\nOne two three\n\nFour", 2: "First story", 3: "Second story", 4: "", 5: "just text <here", 6: "open"}
    assert found == {k: (t, len(t)) for k, t in texts.items()}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_shared_lines_go_wherever_a_site_is_cut(spark, partitions):
    """Made-up pages of one site: runs of copies, marked pages between plain ones, and a site of copies only."""
    plain, marked = "<div>Our site</div><p>{}</p><p>Call us</p>", "<div>Our site</div><article>{}</article>"
    stories = ["First"] * 30 + ["Second"] + ["Third"] * 30
    rows = [(i, f"http://b.example/{i:03}", (marked if i % 3 == 1 else plain).format(s), s) for i, s in enumerate(stories)]
    rows += [(i, f"http://c.example/{i}", plain.format("Same"), "Our site\n\nSame\n\nCall us") for i in range(100, 120)]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string").repartition(4)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found == {r[0]: r[3] for r in rows}


def test_lines_of_the_site_go_from_marked_articles(spark):
    """Made-up articles: what neighbours share around the paragraphs goes, but no paragraph, and nothing that two versions of one article share."""
    page = "<article><h1>{}</h1><div>Tell your friends</div><p>{}</p><p>{}</p><div>{}</div><div>Read our terms</div></article>"
    parts = [("One", "a", "b", "Ann"), ("Two", "c", "d", "Bob"), ("Three", "e", "f", "Cy")]
    rows = [(i, f"http://b.example/{i}", page.format(*p), "\n\n".join(p)) for i, p in enumerate(parts)]
    versions = [("Old", "same", "g", "Di"), ("New", "same", "h", "Di")]
    rows += [(9 + i, f"http://c.example/{i}", page.format(*p), "\n\n".join([p[0], "Tell your friends", *p[1:], "Read our terms"])) for i, p in enumerate(versions)]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string").repartition(3)
    assert {r.page_id: r.text for r in page_text.extract_text(pages).collect()} == {r[0]: r[3] for r in rows}


def test_likelihoods(spark):
    """Made-up documents; base scores are recomputed here, and the lattice is summed over all spellings."""
    texts = [None, "", "Tree river tree", "tree stone zzq", "river\tstone ☃"] * 8
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    rows = language_model.score_documents(documents, model, table_size=2).collect()
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    pieces = language_model.read_pieces(model)
    weights = np.log(np.random.default_rng(0).random(len(pieces.texts)))
    (_, points), = language_model.groups_by_length(["there"])
    arcs = language_model.arc_weights(language_model.substring_ids(points, pieces), weights)

    def spell(text):
        return 1.0 if not text else sum(math.exp(weights[i]) * spell(text[len(pieces.texts[i]):]) for i in pieces.ids if text.startswith(pieces.texts[i]))

    assert math.exp(language_model.forward(arcs)[0, -1]) == pytest.approx(spell("▁there"))
    assert language_model.backward(arcs)[0, 0] == pytest.approx(language_model.forward(arcs)[0, -1])


def test_likelihoods_sum_over_all_spellings(spark):
    """Every spelling of every word is written out here, for the pieces' expected use and for the scores of made-up documents."""
    texts = ["Tree river tree", "tree stones zzq", "river\tstone ☃", "", None, "there ☃☃ river", "stone tree rivers", "trees"] * 3
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = {r.doc_id: (r.held_out, r.score) for r in language_model.score_documents(documents, model, table_size=3).collect()}
    pieces = language_model.read_pieces(model)
    usable = {pieces.texts[i]: i for i in pieces.ids}
    first = {i for t, i in usable.items() if t.startswith("▁")}

    def spellings(text):
        if not text:
            yield ()
        for size in range(1, len(text) + 1):
            if text[:size] in usable or size == 1:
                yield from ((usable.get(text[:size]), *rest) for rest in spellings(text[size:]))

    def share_out(uses, words):
        opening, later = (sum(uses[i] + 0.01 for i in usable.values() if (i in first) == kind) for kind in (True, False))
        ends = (words + 1) / (words + later + 2)
        return {i: (uses[i] + 0.01) / opening if i in first else (uses[i] + 0.01) / later * (1 - ends) for i in usable.values()} | {None: 1e-9}, ends

    def weigh(spelling):
        return math.prod(weights[i] for i in spelling)

    own = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in own.items() if not found[i][0] for w in words)
    total, distinct, size = sum(counts.values()), len(counts), len(pieces.texts)
    weights, ends = share_out({i: size / (10 - min(max(pieces.scores[i], -size), 0)) for i in usable.values()}, size)
    uses = Counter()
    for word in filter(None, counts):
        ways = list(spellings("▁" + word))
        whole = sum(map(weigh, ways))
        for way in ways:
            for i in way:
                uses[i] += weigh(way) / whole
    weights, ends = share_out(uses, distinct)

    def chance(word):
        spelled = sum(map(weigh, spellings("▁" + word))) * ends if word else 1 / (total + distinct + 1)
        return max(counts[word] - 0.75, 0) / total + 0.75 * distinct / total * spelled

    assert {held for held, _ in found.values()} == {True, False}
    for i, words in own.items():
        assert found[i][1] == pytest.approx(sum(math.log10(chance(w)) for w in words), rel=1e-6)


def test_article_parts_stay_whatever_their_names_begin_with():
    """Made-up markup: only what an element is called as a whole tells that it stands beside the text."""
    inside = [("section", "related-work"), ("p", "notice-period"), ("div", "menu-planning"), ("div", "adsorption"), ("p", "bannerman story")]
    beside = [("div", "ad"), ("div", "ad-slot"), ("ul", "comment-list"), ("div", "x cookie-notice"), ("div", "siteFooter"), ("div", "related-posts")]
    page = "".join(f'<{tag} class="{name}">{name}</{tag}>' for tag, name in inside + beside)
    for whole in (f"<main>{page}</main>", f"<body>{page}</body>"):
        assert page_text.page_blocks(whole)[0] == [name for _, name in inside]


def test_unclosed_tags_take_linear_time():
    text = "if a<b and c<d then <! or </ or <?x \"y' " * 100_000
    begun = time.monotonic()
    blocks, _ = page_text.page_blocks(f"<p>start</p>{text}")
    assert blocks[0] == "start" and len(blocks[1]) > 3_000_000 and time.monotonic() - begun < 20


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        own, other = ([f"line {i}" for i in rng.sample(range(9), rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, a in enumerate(own):
            for j, b in enumerate(other):
                best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
        shared = [own[i] for i in sorted(page_text.shared_lines(own, other))]
        rest = iter(other)
        assert len(shared) == best[-1][-1] and all(line in rest for line in shared)
