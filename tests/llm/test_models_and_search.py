"""Held-out accuracy of the models; searches against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from tidemill.llm import hosts, language, licenses, neighbours, toxicity

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_texts(spark, odd, empty):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet")
    samples = language.draw_samples(docs.filter("doc_id % 5 != 0"))
    assert [s.language for s in samples] == ["de", "en", "es", "fr"]
    held = docs.filter("doc_id % 5 = 0")
    right = language.identify(held, samples).join(held, "doc_id").filter("lang = lang_pred").count()
    assert right >= 0.98 * held.count()
    rows = language.identify(odd, samples).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {1: "und", 2: "und", 3: "und"}
    assert {r.lang_pred for r in language.identify(odd, []).collect()} == {"und"}
    assert language.identify(empty, samples).count() == 0


def test_languages_with_many_letters_are_told_apart():
    """Made-up languages of 300 letters each, most of them shared, whose words differ."""
    rng = np.random.default_rng(8)
    letters = [chr(0x4E00 + i) for i in range(350)]
    vocabulary = [["".join(rng.choice(letters[k * 50 : k * 50 + 300], 2)) for _ in range(400)] for k in range(2)]
    write = lambda k, n: " ".join(rng.choice(vocabulary[k], n))
    model = language._model(tuple(language.Sample(str(k), write(k, 8000)) for k in range(2)))
    letters_seen, phrases = language._parse([write(k % 2, 40) for k in range(40)], model)
    assert ((phrases * model.bits).argmin(axis=1) == np.arange(40) % 2).all() and letters_seen.min() > 0


def test_phrases_are_the_longest_that_occur():
    sample = language.Sample("x", "abcab dabba")
    model = language._model((sample,))
    for text in ("abcabba", "dab abc zzz ab", "b", "bbbbb caba" * 60):
        letters, phrases = language._parse([text], model)
        count = 0
        clean = "".join(c if c.isalpha() else " " for c in text)
        for at in range(0, len(clean), 256):
            part, i = clean[at : at + 256], 0
            while i < len(part):
                n = 1
                while i + n < len(part) and part[i : i + n + 1] in sample.text:
                    n += 1
                i, count = i + n, count + 1
        assert phrases[0, 0] == count and letters[0] == sum(c.isalpha() for c in text)


def test_toxicity_of_held_out_texts(spark, odd, empty):
    large = os.path.join(os.path.dirname(SMALL), "sf0.1")
    docs, labels = spark.read.parquet(f"{large}/documents.parquet"), spark.read.parquet(f"{large}/labels.parquet")
    model = toxicity.train(docs, labels.filter("doc_id % 4 != 2"))
    held = labels.filter("doc_id % 4 = 2").join(docs, "doc_id")
    found = toxicity.score(held, model).join(held.select("doc_id", "lang", "toxic"), "doc_id").groupBy("lang", "toxic")
    share = {(r.lang, r.toxic): r.share for r in found.agg(F.avg((F.col("score") >= 0.3).cast("int")).alias("share")).collect()}
    assert {language for language, _ in share} == {"de", "en", "es", "fr"}
    for language in ("de", "en", "es", "fr"):
        assert share[language, 1] >= 0.8 and share[language, 0] <= 0.05
    assert all(r.score < 0.3 for r in toxicity.score(odd, model).collect())
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0


def test_many_silent_voters_do_not_outvote_a_label():
    """Made-up votes: twelve voters that know one kind of toxic text, and labels that also name another."""
    votes = np.zeros((1000, 12), bool)
    votes[:60] = np.random.default_rng(2).random((60, 12)) < 0.8
    labels = np.r_[np.ones(100, int), np.zeros(900, int)]
    _, posterior = toxicity.fit_label_model(votes, labels)
    assert (posterior[:100] > 0.5).all() and (posterior[100:] < 0.5).all()


def test_label_model_finds_accuracies_and_repeats():
    """Made-up votes: three voters of known accuracy, and a fourth that repeats the third."""
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.2
    fires = lambda yes, no: np.where(truth, rng.random(len(truth)) < yes, rng.random(len(truth)) < no)
    third = fires(0.7, 0.05)
    votes = np.stack([fires(0.9, 0.02), fires(0.8, 0.05), third, third], axis=1)
    model, posterior = toxicity.fit_label_model(votes, np.full(len(truth), -1))
    assert np.allclose(model.on_toxic[:3], (0.9, 0.8, 0.7), atol=0.05) and np.allclose(model.on_other[:3], (0.02, 0.05, 0.05), atol=0.03)
    assert model.weight[3] < 0.6 < model.weight[0]
    assert ((posterior > 0.5) == truth).mean() > 0.96


def test_neighbours(spark):
    """Made-up vectors with clusters, many copies of one vector, and rows that take no part."""
    rng = np.random.default_rng(3)
    v = (rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 24)) * 0.4).astype(np.float32)
    v[1000:2000] = v[1000]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [1.0, None] * 12), (5400, [1.0] * 3), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 100))
    hits = 0
    for q, found in got.items():
        far = np.sqrt(((v.astype(float) - v[q].astype(float)) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits += len(set(order) & {i for i, _ in found})
        assert len(found) == 10 and all(abs(far[i] - s) < 1e-12 for i, s in found)
        assert found == sorted(found, key=lambda x: (x[1], x[0]))
        if 1000 <= q < 2000:
            assert [i for i, _ in found] == order
    assert hits >= 0.9 * 10 * len(got)
    few = neighbours.nearest(table.filter("vec_id < 4"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert neighbours.nearest(table.filter("vec_id = 5000"), F.lit(True)).count() == 0
    some = table.filter("vec_id < 50")
    once, twice = (neighbours.nearest(t, F.col("vec_id") == 0, probed=1).orderBy("rank").collect() for t in (some, some.union(some.filter("vec_id = 0"))))
    assert len({r.vec_id for r in twice}) == 10 and [r.vec_id for r in twice] == [r.vec_id for r in once]


def test_license_notices(odd, empty):
    find = lambda text: [n.license for n in licenses.find_notices(text)]
    assert find("a b\nReleased under the MIT License.\nReleased under the MIT License.") == ["MIT", "MIT"]
    assert find("Licensed under CC BY-NC 4.0.") == ["CC-BY-NC-4.0"]
    assert find("licensed, as it is, under the GNU general public License version 2") == []
    assert find("x " * 9000 + "This work is Licensed under the GNU General Public License, version 3 y") == ["GPL-3.0"]
    assert find("The license of the driver was under the seat") == []
    rows = licenses.scan_licenses(odd).collect()
    assert len(rows) == odd.count() and {r.license for r in rows} == {None}
    assert licenses.scan_licenses(empty).count() == 0


def test_licenses_are_told_from_their_relatives():
    find = lambda text: [n.license for n in licenses.find_notices(text)]
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    assert find(header.format("General", 2)) == ["GPL-2.0-or-later"]
    assert find(header.format("General", 3)) == ["GPL-3.0-or-later"]
    assert find(header.format("Affero General", 3)) == ["AGPL-3.0-or-later"]
    assert find(header.format("Lesser General", 2.1)) == ["LGPL-2.1-or-later"]
    assert find(header.format("Affero General", 7)) == []
    assert find("Licensed under the GNU Lesser General Public License, version 2.1") == ["LGPL-2.1"]
    assert find("This work is licensed under the GNU General Public License, version 3. Chapter 2 came later.") == ["GPL-3.0"]
    assert find("This work is licensed under the GNU General Public License (GPL), version 3.0 or later") == ["GPL-3.0-or-later"]
    assert find("Licensed under the Apache License 2.0") == ["Apache-2.0"]
    assert find("Licensed under the Apache License, Version 1.1") == []
    assert find("Licensed under CC BY-NC-SA 4.0") == ["CC-BY-NC-SA-4.0"]
    assert find("Released under the BSD 2-Clause License") == ["BSD-2-Clause"]
    for clauses in (licenses._BSD_CONDITIONS, licenses._BSD_CONDITIONS + licenses._BSD_WARRANTY):
        assert find(clauses) == ["BSD-2-Clause"]
    names = licenses._BSD_NAMES.replace("copyright holder", "University").replace("its contributors", "those who helped")
    assert find(licenses._BSD_CONDITIONS + names + licenses._BSD_WARRANTY) == ["BSD-3-Clause"]
    assert find(licenses._BSD_CONDITIONS + licenses._BSD_ADVERTISING + names + licenses._BSD_WARRANTY) == ["BSD-4-Clause"]
    grant = licenses._GRANT + licenses._GRANT_TO_OTHERS
    assert find(licenses._GRANT) == find(grant + licenses._MIT_CONDITION + licenses._MIT_WARRANTY) == ["MIT"]
    assert find(grant + licenses._MIT_WARRANTY) == ["MIT-0"]


def test_every_altered_notice_is_found():
    """Made-up files of several notices, most with words missing or added."""
    whole = licenses._GRANT + licenses._GRANT_TO_OTHERS + licenses._MIT_CONDITION + licenses._MIT_WARRANTY
    altered = whole.replace("merge, ", "").replace("sublicense, ", "")
    for text in (f"{whole} {altered}", f"{altered}\n{whole}", f"{altered} And so on. " * 3 + whole):
        assert len(licenses.find_notices(text)) == text.count("Permission is hereby")
    rng = np.random.default_rng(3)
    for name, text in licenses.NOTICES:
        words = licenses._BRACES.sub(lambda m: "" if m[1] else m[2], text).split()
        if len(words) < 60:
            continue
        copies = []
        for _ in range(5):
            # words of the telling phrases stay
            loose = [i for i, w in enumerate(words) if not any(w.strip('.,') in m[2] for m in licenses._BRACES.finditer(text))]
            lost = set(rng.choice(loose, len(words) // 12, replace=False))
            copies.append(" ".join(w for i, w in enumerate(words) if i not in lost))
        assert [n.license for n in licenses.find_notices("\n\n".join([*copies, " ".join(words)]))] == [name] * 6


def longest_common(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, best[j] = best[j], before + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


def test_alignment_of_distinct_words_is_the_longest():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = ([str(x) for x in rng.permutation(12)[: rng.integers(0, 12)]] for _ in range(2))
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(pairs) <= longest_common(a, b)
        if not pairs:
            assert not set(a) & set(b)


RULES = [hosts.Rule("block", "bad.org"), hosts.Rule("allow", "bad.org", "/ok/"), hosts.Rule("allow", "good.org")]


def test_urls_and_link_graph(spark):
    """Made-up pages: a host that links to a blocked one, one that a trusted one links to, and odd URLs."""
    link = lambda *to: "".join(f'<a href="{x}">x</a>' for x in to)
    pages = [
        (1, "http://WWW.Bad.org/x?y#z", link("/own")), (2, "http://bad.org/ok/a", None), (3, "http://bad.org", ""),
        (4, "https://farm.net/a", link("http://bad.org/1", "//www.bad.org/2")), (5, "https://farm.net/b", link("https://WWW.bad.org/x")),
        (6, "http://good.org/", link("http://friend.net/x")), (7, "http://friend.net/y://z", link("http://bad.org/")),
        (8, None, None), (9, "no scheme", link("http://bad.org/")), (10, "http://notbad.org/", None), (1, "http://WWW.Bad.org/x?y#z", link("/own")),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(table, RULES).collect()}
    assert got[1] == ("www.bad.org", "/x", "bad.org/", "block")
    assert got[2] == ("bad.org", "/ok/a", "bad.org/ok/", "allow")
    assert got[3][:3] == ("bad.org", "", None)
    assert got[4] == ("farm.net", "/a", None, "block")
    assert got[7] == ("friend.net", "/y://z", None, "allow")
    assert got[8] == got[9] == ("", "", None, "allow")
    assert got[10] == ("notbad.org", "/", None, "allow")
    assert hosts.judge_urls(table, RULES).count() == len(pages)
    assert hosts.judge_urls(table.limit(0), RULES).count() == 0


def test_trust_and_distrust_solve_their_equations(spark):
    """A host's score is its own plus the shares that neighbours pass on; such equations can be solved exactly."""
    rng = np.random.default_rng(3)
    names = [f"h{i}" for i in range(12)]
    links = np.triu(rng.random((12, 12)) < 0.3, 1) | np.tril(rng.random((12, 12)) < 0.2, -1)
    own = {"trust": np.where(np.arange(12) < 3, 1.0, 0.0), "distrust": np.where(np.arange(12) > 8, 0.5, 0.0)}
    seeds = [(k, n, float(x)) for k, scores in own.items() for n, x in zip(names, scores) if x]
    edges = [(names[a], names[b]) for a, b in zip(*links.nonzero())]
    got = hosts.spread(spark.createDataFrame(seeds, "kind string, host string, score double"), spark.createDataFrame(edges, "a string, b string"), damping=0.3, tolerance=1e-7)
    got = {(r.kind, r.host): r.score for r in got.collect()}
    for kind, graph in (("trust", links), ("distrust", links.T)):
        passed = 0.3 * graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        want = np.linalg.solve(np.eye(12) - passed.T, own[kind])
        assert np.allclose([got.get((kind, n), 0.0) for n in names], want, atol=1e-6)
