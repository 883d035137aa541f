"""Packing, mixing, archives, page texts and vector search on small made-up rows."""

import random
import re

import numpy as np
import pytest

from tabwright.llm import main_text, mixing, neighbours, packing, warc


def test_best_fit_takes_the_fullest_row():
    pick = random.Random(1)
    sizes = [pick.randint(1, 50) for _ in range(500)]
    rows = packing.best_fit_decreasing(sizes, 50)
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 50) - size)
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(free)
    assert sorted(i for row in rows for i in row) == list(range(500))


def test_packed_rows_give_every_text_back(spark):
    texts = {1: "One two  three \n four." * 30, 2: None, 3: "", 4: "é", 5: "<|endoftext|> x", 6: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    path = packing.default_ranks()
    encoding = packing.load_encoding(path)
    found: dict = {}
    for m in packing.pack_tokens(docs, path, length=32, matrix_rows=2, chunk_tokens=100).collect():
        ids, positions = (np.frombuffer(x, "<u2").reshape(m.n_rows, m.length) for x in (m.ids, m.position_ids))
        for row, at, ends, segments in zip(ids, positions, m.cu_seqlens, m.segments):
            for start, end, s in zip(ends, ends[1:], segments):
                found.setdefault(s.id, {})[s.start] = row[start:end].tolist()
                assert at[start:end].tolist() == list(range(end - start))
    whole = {doc: [t for _, part in sorted(parts.items()) for t in part] for doc, parts in found.items()}
    end = encoding.max_token_value + 1
    assert {d: ids[-1] for d, ids in whole.items()} == dict.fromkeys([1, 4, 5, 6], end)
    assert {d: encoding.decode(ids[:-1]) for d, ids in whole.items()} == {d: t for d, t in texts.items() if t}


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "\t" * 1_000_000 + " b"], ids=["spaces", "line feeds", "tabs"])
def test_endless_white_space_keeps_every_character(text):
    encoder = packing.TextEncoder(packing.default_ranks())
    assert encoder.encoding.decode(encoder.encode(text)) == text


def test_runs_encoded_apart_change_no_id(monkeypatch):
    encoder, pick = packing.TextEncoder(packing.default_ranks()), random.Random(1)
    monkeypatch.setattr(packing, "LONG_RUN", re.compile(packing.LONG_RUN.pattern.replace("10000", "4")))
    for _ in range(5000):
        text = "".join(pick.choice("   \n\n\t\xa0\u3000ab1.'s\x1cé") for _ in range(pick.randint(0, 30)))
        assert encoder.encode(text) == encoder.encoding.encode_ordinary(text)


def test_schedule_stays_within_one_block_of_each_share():
    slots = mixing.apportion({"a": 0.5, "b": 0.3, "c": 0.19, None: 0.0}, 200)
    given = dict.fromkeys(slots, 0)
    for source, _, release, deadline, slot in mixing.cycle_schedule(slots):
        given[source] += 1
        assert release <= slot < deadline
        assert all(abs(n - (slot + 1) * slots[s] / sum(slots.values())) < 1 for s, n in given.items())


def test_mixing_keeps_every_document_once(spark):
    rows = [(i, "big" if i % 3 else None, "t") for i in range(400)] + [(7, "small", "t"), (7, "small", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, s string")
    placed = mixing.mixing_order(docs, {"big": 1, None: 1}, block_rows=4, cycle=20).collect()
    assert len({r._place for r in placed}) == len(rows)
    early = [r.source for r in sorted(placed, key=lambda r: r._place)[:200]]
    assert abs(early.count("big") - early.count(None)) <= 20
    mixed = mixing.mix_sources(docs)
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str) and mixed.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_sends_whole_rows_around_once_to_place_them(spark):
    docs = spark.createDataFrame([(1, "a", "t"), (2, None, "t")], "doc_id long, source string, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast
    try:
        node, steps = mixing.mixing_order(docs)._jdf.queryExecution().executedPlan().initialPlan(), []
        while True:  # the documents are on the left of every join
            steps.append(node.nodeName())
            if node.children().isEmpty():
                break
            node = node.children().apply(0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert steps.count("Exchange") == 1


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "WARC/1.1\r\n and \r\n\r\n text é " * 400
    rows = [(1, "http://a/x y", page), (2, None, page), (3, "u", None), (4, "u", "tiny"), (5, "u", "tiny")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=1000)
    got = {r.id: (r.record_type, r.refers_to, r.payload if r.payload is None else bytes(r.payload).decode(), r.payload_bytes, r.complete)
           for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    size = len(page.encode())
    assert got == {"1": ("response", None, page, size, True), "2": ("revisit", "1", None, size, True),
                   "3": ("response", None, "", 0, True),
                   "4": ("response", None, "tiny", 4, True), "5": ("response", None, "tiny", 4, True)}


def test_a_missing_segment_is_reported():
    parts = [{"number": n, "total": 6 if n == 3 else None, "type": "response", "url": "u", "refers": None,
              "digest": "d", "block": b"ab"} for n in (1, 3)]
    assert warc._assemble("<urn:page:9:d>", parts)[-1] is False


def test_main_text_of_one_page():
    page = ("<head><title>t</title></head><header>top</header><div class='cookie notice'>ok?</div><main><h1>Head</h1>"
            "<p>One &amp;\n two<br><p><b>Three</b> <a href=x>four</a><ul><li>a<li>b</ul><div id=comments><p>nice</div></main>")
    assert main_text.main_text(page) == "Head\nOne & two\nThree four\na\nb"
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_classes_that_only_mention_an_aside_keep_the_text():
    page = ("<html class=no-comments><body class='comments-open has-sidebar'><article class='post no-comments'><p>Story"
            "<div class=with-sidebar><p>goes on</div><div class='post-end comments-list'><p>nice</div>"
            "<div id=sidebar><p>links</div></article></body></html>")
    assert main_text.main_text(page) == "Story\ngoes on"


def test_template_branches_of_a_site_are_removed(spark):
    def page(i):
        return (f"<body><div class=box><p>All rights with us</p></div><div class=text><p>Story {i} goes on</p>"
                f"<p>and ends {i * 7}</p></div></body>")
    rows = [(i, "https://Site.example/a", page(i)) for i in range(8)] + [(9, "https://b.example", page(9)), (10, None, None)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3 goes on\nand ends 21"
    assert got[9].startswith("All rights with us") and got[10] == ""


def test_two_pages_are_enough_to_know_a_template(spark):
    rows = [(i, "https://a.example/", f"<div class=box><p>All rights with us</div><div class=text><p>Story {i} goes on and on</div>")
            for i in range(2)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"Story 0 goes on and on", "Story 1 goes on and on"}


def test_headings_that_pages_share_stay_in_the_article(spark):
    page = ("<body><div class=box><h3>Our shop</h3><p>Buy our pans today</p></div><article><h1>Dish {0}</h1><h2>Ingredients</h2>"
            "<p>{0} eggs and a good deal of flour</p><h2>Method</h2><p>Stir it {0} times, then bake it</p></article></body>")
    rows = [(i, "https://food.example/a", page.format(i)) for i in range(6)] * 2 + [(9, None, None), (10, "x", "")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = [f"Dish {i}\nIngredients\n{i} eggs and a good deal of flour\nMethod\nStir it {i} times, then bake it" for i in range(6)]
    assert sorted(r.text for r in got) == sorted(expected * 2 + ["", ""])


def test_headings_of_a_template_box_go_with_it(spark):
    page = "<div class=box><h3>Our shop</h3><p>Buy our pans</p></div><div class=story><p>Story {0} goes on and on, for {0} pages</p></div>"
    rows = [(i, "https://food.example/a", page.format(i)) for i in range(6)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Story {i} goes on and on, for {i} pages" for i in range(6)}


@pytest.mark.parametrize("page, text", [
    ("<div><p>The story itself stands outside and is long</p></div><article><p>Teaser</p></article>",
     "The story itself stands outside and is long\nTeaser"),
    ("<article><p>The story</p></article><article class=comment><p>First!</p></article>", "The story"),
    ("<article><p>The story</p><article id=comment-12><p>First!</p></article></article>", "The story"),
    ("<p title='1 > 0'>One is more</p>", "One is more"),
    ('<p title="a > b" class="x">More</p><p class="odd>Kept</p>', "More\nKept"),
    ("<p>" + "long " * 200_000 + "</p>", ("long " * 200_000).strip()),
])
def test_what_belongs_to_the_text(page, text):
    assert main_text.main_text(page) == text


def test_no_pages_have_no_texts(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("block_rows", [8192, 20])
def test_neighbours_against_all_pairs(spark, block_rows):
    random_numbers = np.random.default_rng(2)
    x = random_numbers.normal(size=(300, 24))
    x[100:140] = x[0]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 24), (901, [float("nan")] * 24)]
    got = neighbours.nearest_by_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0",
                                       block_rows=block_rows).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {(r.query_id, r.vec_id) for r in got}
    best = set()
    for q in range(0, 300, 50):
        score = np.round(x @ x[q], 9)
        score[q] = -2
        best |= {(q, int(i)) for i in np.lexsort((np.arange(300), -score))[:5]}
    assert len(got) == 30 and len(best & found) >= 27
    assert {(0, i) for i in range(100, 105)} <= found


def test_few_vectors_return_all_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 2.0])]
    got = neighbours.nearest_by_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id = 0").collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 2, 0.0), (2, 1, -1.0)]


def test_vectors_of_another_length_do_not_displace_the_rest(spark):
    rows = [(i, [1.0, float(i)]) for i in range(8)] + [(8, [1.0, 2.0, 3.0]), (9, [1.0, 2.0, 4.0]), (10, [1.0] * 5)]
    got = neighbours.nearest_by_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                       "vec_id in (0, 8, 10)", k=3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (8, 1, 9)]


def test_clustered_vectors_need_less_of_a_larger_table():
    random_numbers = np.random.default_rng(5)
    shares = []
    for clusters in (50, 5000):
        centres = random_numbers.normal(size=(min(clusters, 200), 64))
        near = centres + 0.2 * random_numbers.normal(size=centres.shape)
        unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (centres, near)]
        rotations = 1 + int(np.log(10 * clusters) / np.log(128))
        shares.append(neighbours.cheapest_setting(list(zip(*unit)), rotations, 0.95).compared)
    assert shares[1] < shares[0] < 0.2


def test_search_finds_most_neighbours_of_given_vectors(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    got = neighbours.nearest_by_cosine(vectors, "vec_id % 10 = 0").collect()
    rows = vectors.where("embedding is not null").select("vec_id", "embedding").collect()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found, asked = {(r.query_id, r.vec_id) for r in got}, np.flatnonzero(ids % 10 == 0)
    best = {(int(ids[q]), int(ids[i])) for q in asked for i in np.argsort(-np.where(ids == ids[q], -2, x @ x[q]))[:5]}
    assert len(best & found) >= 0.9 * len(best)


def test_no_vectors_have_no_neighbours(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert neighbours.nearest_by_cosine(nothing, "true").count() == 0
