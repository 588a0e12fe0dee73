"""The text operators on small rows made up here, with nulls, empty and long texts, repeats and odd extra columns."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest

from pricehouse.llm import article_text, hamming_search, language_model, license_rules, mixing, near_duplicates, packing, quality, repeated_lines, vector_search
from pricehouse.llm.queries import tokenizer_file

DRAW = np.random.default_rng(1)


def prose(words: int) -> str:
    return " ".join("".join(DRAW.choice(list("abcdefgh"), 5)) for _ in range(words))


def documents(spark, texts, source="s"):
    """Also holds columns whose names the operators use inside."""
    rows = [(i, t, source, 0, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, rank int, key string")


ODD = [None, "", " \n\t", "one", "x" * 5000]


def test_repeated_runs_lose_their_later_copies(spark):
    a, b, c = prose(30), prose(30), prose(60)
    texts = [f"{a}\n{b}\nown 1", f"own 2\n{a}\n{b}", f"{a}\nown 3", c, f"{c}\ntail", c, *ODD]
    got = {r.doc_id: (r.text, r.cut_lines) for r in repeated_lines.drop_repeated_runs(documents(spark, texts)).collect()}
    assert got[0] == (texts[0], 0)
    assert got[1] == ("own 2", 2)
    assert got[2] == (texts[2], 0)  # 30 words are too few
    assert got[4] == ("tail", 1) and got[5] == ("", 1)
    assert all(got[i] == (t, 0) for i, t in enumerate(texts) if i > 5)
    assert repeated_lines.drop_repeated_runs(documents(spark, [])).count() == 0


def test_near_duplicates_are_classed_by_shingle_similarity(spark):
    base = prose(200).split()
    near = [*base[:100], "changed", *base[101:]]
    far = base[:60] + prose(140).split()
    texts = [" ".join(base), " ".join(near), " ".join(far), " ".join(base), " ".join(reversed(base)), *ODD, ""]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [0, 0, 2, 0, 4]
    assert got[5] == got[6] == got[10] == 5 and got[9] == 9
    assert near_duplicates.drop_near_duplicates(documents(spark, texts)).count() == 7
    assert near_duplicates.duplicate_classes(documents(spark, [])).count() == 0


def test_near_duplicates_of_one_original_are_one_class_however_many(spark):
    base = prose(300).split()
    texts = [" ".join(base)]
    for _ in range(100):
        copy = list(base)
        for at in DRAW.choice(300, 5, replace=False):
            copy[at] = prose(1)
        texts.append(" ".join(copy))
    shingles = list(near_duplicates._shingles_of(pa.array(texts)))
    alike = [near_duplicates.aligned_similarity(shingles[0], s) >= near_duplicates.THRESHOLD for s in shingles]
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents(spark, texts)).collect()}
    assert sum(alike) > 90 and all(got[i] == 0 for i, a in enumerate(alike) if a)


def test_mix_meets_targets_and_never_exceeds_two_copies(spark):
    docs = documents(spark, ["a b"] * 300, "p").union(documents(spark, ["a b c"] * 300, "q")).union(documents(spark, [None, "x"], None))
    rows = [(r.source, r.mix) for r in mixing.repetitions(docs).collect()]
    target = {s: m.target for s, m in rows}
    # 1501 words times 1.5; p may take twice its 600, q and the source without a name share the rest by weight 1 and 2.
    assert target["p"] == 1200 and target[None] == 2 and target["q"] == pytest.approx(1.5 * 1501 - 1202)
    assert all(m.copies <= 2 for _, m in rows)
    taken = sum(m.size * m.copies for s, m in rows if s == "p")
    assert taken == 1200
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.repetitions(documents(spark, [])).count() == 0


def test_packed_pieces_rebuild_every_document(spark):
    texts = [prose(n) for n in (1, 30, 200, 900)] + ["one<|endoftext|> two <|endoftext|><|endoftext", " " * 1_100_000 + "a" + "\n" * 1_100_000, *ODD]
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_file()).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == own[0].context and own[0].context & (own[0].context - 1) == 0


def test_quality_network_tells_shouting_from_prose(spark):
    texts = [prose(40) if i % 2 else prose(40).upper().replace(" ", "!! ") for i in range(120)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (999, 0), (3, None)], "doc_id long, quality int")
    network = quality.train_quality(docs, labels)
    score = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score("text", network).alias("s")).collect()}
    assert all((score[i] > 0.5) == (i % 2 == 1) for i in range(80, 120))
    assert all(0 <= s <= 1 for s in score.values())


def test_language_model_gives_exact_word_scores_and_prefers_seen_pairs(spark):
    texts = ["Red fox runs", "red fox sleeps", "blue dog runs", "red fox eats", None]
    scored = documents(spark, ["red fox", "fox red", "zebra", None])
    trie = language_model.train(documents(spark, texts))
    got = {r.doc_id: r.s for r in scored.select("doc_id", language_model.text_scores("text", trie).alias("s")).collect()}
    assert trie.tokens == 17 and [got[i].n_tokens for i in range(4)] == [3, 3, 2, 1] and got[2].n_known == 1
    # 17 tokens of 8 kinds, the end among them, and one unseen kind: 17 + 9 in all.
    assert got[0].base_score == pytest.approx(np.log10([4 / 26, 4 / 26, 6 / 26]).sum())
    assert got[0].score > got[1].score


def test_language_model_knows_pairs_seen_once(spark):
    trie = language_model.train(documents(spark, ["a b c d", "d c a b x"]))
    scored = documents(spark, ["c d", "d b"]).select("doc_id", language_model.text_scores("text", trie).alias("s"))
    got = {r.doc_id: r.s for r in scored.collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score) and got[0].score > got[1].score + 0.3


def test_elias_fano_round_trip():
    for values in ([0], [0, 0, 5, 5, 1000], np.cumsum(DRAW.integers(0, 90, 5000)), np.repeat([3, 10**6], 700)):
        values = np.array(values)
        assert (language_model.EliasFano.encode(values)[np.arange(len(values))] == values).all()


def test_licence_phrases_and_rules(spark):
    texts = ["Under the MIT License. mit-license", "GNU General Public License, version 3.0 or later", "CC BY CC-BY 4.0",
             "Licensed under the Apache License, Version 2.0", "permit licensees", *ODD]
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(documents(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels) == (6, 2, 2, 4, "mit")
    assert got[1].labels == "gpl,gpl-3.0" and got[3].labels == "apache,apache-2.0"
    assert got[2].n_base == 2 and got[2].base_labels == "cc-by"
    assert all(got[i].labels == "" and got[i].score == 0 and got[i].first_word is None for i in range(4, 10))


def test_licences_named_without_the_word_licence(spark):
    texts = {"Released under MPL 2.0": "mpl-2.0", "distributed under Apache 2.0": "apache-2.0", "available under BSD 3-Clause": "bsd-3-clause", "see Eclipse Public 2.0": "epl-2.0"}
    got = {r.doc_id: set(r.licenses.labels.split(",")) for r in license_rules.scan_licenses(documents(spark, list(texts))).collect()}
    assert all(label in got[i] for i, label in enumerate(texts.values()))


def test_every_licence_rule_passes_the_prefilter():
    names = [line.split(";") for line in license_rules.FAMILIES.split("\n") if line]
    examples = [*license_rules.SENTENCES.values(), *license_rules.PHRASES]
    for label, all_names, versions in names:
        examples.append(f"spdx license identifier {label.replace('-', ' ')}")
        for name in all_names.strip().split("|"):
            examples += [f"released under {name}", f"{name} license", f"{name} licence"]
            examples += [f"{name} {version.replace('.', ' ')}" for version in versions.split()]
    rules = license_rules.rules()
    assert all(any(re.search(r.pattern, e) for e in examples) for r in rules if r.rank != 2)
    assert [e for e in examples if not any(k in e for k in license_rules.prefilter())] == []


def test_article_inside_a_form_or_a_named_container_is_text():
    body = "<article><h1>A title</h1><p>first line of the text<div class=comments><article>nice post</article></div></article>"
    for page in (f"<form id=page><nav><a href=/>Home</a></nav>{body}</form>", f"<div class='right-sidebar'>{body}</div>", f"<form><main>{body}</main></form>"):
        assert article_text.main_text(page) == "A title\n\nfirst line of the text"


def test_article_text_leaves_page_furniture_out():
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class='sidebar'>side words here</div><article><h1>A &amp; B</h1><p>first<br>line <b>bold</b>"
            "<p>second<form>your name</form></article><section id=comments><p>nice post</section><script>'<p>no'</script><footer>me</footer>")
    assert article_text.main_text(page) == "A & B\n\nfirst line bold\n\nsecond"
    assert article_text.main_text("") == "" and article_text.main_text("<p") == ""


@pytest.mark.parametrize("page, text", [
    ("<article class='post category-social tags-news share-enabled'><p>text</p></article>", "text"),
    ("<article><p class='advertisement'>buy this</p><p>text</p><h2>more</h2></article>", "text\n\nmore"),
    ("<article><p>see</p><ul><li><a href=a>one link</a></li><li><a href=b>two</a></li></ul><p>end</p></article>", "see\n\none link\n\ntwo\n\nend"),
    ("<section id=comments><article class='comment-4'><p>nice</p></article></section><article><p>text</p></article>", "text"),
])
def test_article_text_keeps_whole_articles(page, text):
    assert article_text.main_text(page) == text


def vectors(spark, n=900):
    rows = [(i, v.tolist()) for i, v in enumerate(DRAW.normal(size=(n, 16)).round(2))]
    # Made-up faulty vectors, and one row twice.
    rows += [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (None, [1.0] * 16), rows[3]]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_vector_search_recall(spark):
    rows, df = vectors(spark)
    from pyspark.sql import functions as F

    found: dict = {}
    for r in vector_search.search_vectors(df, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    matrix = np.array([v for _, v in rows[:900]], np.float32).astype(float)
    hits = []
    for q in range(0, 900, 20):
        best = [i for i in np.lexsort((np.arange(900), -(matrix @ matrix[q]))) if i != q][:10]
        hits.append(len(set(best) & set(found[q])) / 10)
    assert np.mean(hits) >= 0.9 and set(found) == set(range(0, 900, 20))


def test_vector_search_recall_with_unequal_lengths(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(vector_search, "LIST_ROWS", 16)
    draw = np.random.default_rng(4)
    matrix = draw.normal(size=(8000, 32)) * (draw.pareto(1.5, 8000) + 1)[:, None]
    matrix[17] *= 1e6
    matrix = matrix.astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    found: dict = {}
    for r in vector_search.search_vectors(df, F.col("vec_id") % 80 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for q in range(0, 8000, 80):
        best = [i for i in np.argsort(-(matrix @ matrix[q])) if i != q][:20]
        hits.append(len(set(best) & found[q]) / 20)
    assert np.mean(hits) >= 0.9


def test_repeated_vector_rows_take_no_neighbours_place(spark):
    from pyspark.sql import functions as F

    matrix = DRAW.normal(size=(60, 16)).astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] * 3
    found = vector_search.search_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in np.argsort(-(matrix @ matrix[0])) if i != 0][:20]


def test_lists_read_and_sample_grow_with_the_lists():
    lists = 3000
    assert vector_search.lists_read(lists) == 150 and vector_search.lists_read(200) == 48
    assert vector_search.sample_rows(lists) == 96_000 and vector_search.sample_rows(200) == 20_000


def test_copies_of_a_vector_rank_by_id(spark):
    from pyspark.sql import functions as F

    copies = [(i, [0.1, 0.7, 0.3]) for i in range(300)] + [(i, [0.01, 0.02, 0.0]) for i in range(300, 320)]
    found = vector_search.search_vectors(spark.createDataFrame(copies, "vec_id long, embedding array<float>"), F.col("vec_id") == 2, 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 0), (2, 1), (3, 3), (4, 4), (5, 5)]
    assert len({r.score for r in found}) == 1


def test_code_search_is_exact(spark):
    rows, df = vectors(spark)
    from pyspark.sql import functions as F

    codes = df.where("vec_id < 900").select("vec_id", hamming_search.sign_code("embedding").alias("code"))
    got: dict = {}
    for r in hamming_search.search_codes(codes, F.col("vec_id") % 50 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    bits = np.array([v for _, v in rows[:900]], np.float32) > 0
    for q in range(0, 900, 50):
        apart = (bits != bits[q]).sum(1)
        assert got[q] == sorted((int(apart[i]), i) for i in range(900) if i != q)[:7]


