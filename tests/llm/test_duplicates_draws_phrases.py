"""Exact duplicates, resampling and phrases against brute force."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from tidemill.llm import exact, phrases, resampling


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_exact_duplicates(spark, odd, documents, most_sent):
    # made-up rows: equal but for case, equal openings and lengths but other ends, and a letter that only looks like one
    made = [(i, t) for i, t in enumerate(["Same Text", "same text", "É", "é", "x" * 300 + "a", "x" * 300 + "b", "X" * 300 + "A", None, ""])]
    for docs in (odd, documents, spark.createDataFrame(made, "doc_id long, text string")):
        rows = docs.collect()
        groups = defaultdict(list)
        for r in rows:
            groups[lowered(r.text)].append(r.doc_id)
        largest = lambda ids: max((i for i in ids if i is not None), default=None)
        want = Counter((r.doc_id, largest(g := groups[lowered(r.text)]), len(g)) for r in rows)
        got = exact.exact_duplicates(docs, also=["text"], most_sent=most_sent).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        kept = [r for r in got if r.kept]
        assert Counter(lowered(r.text) for r in kept) == Counter(groups.keys()) and all(r.doc_id == r.keep_id for r in kept)


def plain_draws(docs, target, share, least, buckets=10_000):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def features(text):
        words = word.findall(lowered(text))
        return words, [crc32(f.encode()) % buckets for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    s, t = Counter(), Counter()
    for rows, counts in ((docs, s), (target, t)):
        for _, text in rows:
            counts.update(features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    out, able = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= least:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: math.floor(share * len(able))], 1):
        out[i][3] = rank
    return out


def test_draws_are_the_highest_scores(spark, documents):
    target = spark.read.parquet(documents.inputFiles()[0].replace("documents", "benchmark"))
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    for share in (0.25, 1.0, 0.0):
        got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in resampling.resample(documents, target, share=share).collect()}
        assert got == plain_draws(docs, [(None, r.text) for r in target.collect()], share, 20)


def test_draws_of_odd_rows(spark, odd, empty):
    rows = resampling.resample(odd, odd, share=1.0, least_words=0).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, odd.count() + 1))
    assert {r.n_features for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert resampling.resample(empty, odd).count() == 0
    assert resampling.resample(odd, empty).count() == odd.count()


def test_last_drawn_tells_ties_apart(spark):
    rows = spark.createDataFrame([(s, i) for s in (-5, 3, 3, 3, 2**40) for i in range(7)], "s long, i long")
    order = sorted((r.s, r.i) for r in rows.collect())
    for wanted in (1, 8, 20, 35):
        s, i = resampling.last_drawn(rows, ["s", "i"], wanted)
        assert (s, i) == order[wanted - 1]
    assert resampling.last_drawn(rows, ["s", "i"], 0) is None


def plain_phrases(docs, longest=3, least=10, most=2000):
    f, total = defaultdict(Counter), Counter()
    for language, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language or "und"] += len(words)
            for n in range(1, longest + 1):
                f[language or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for language, counts in f.items():
        rows = []
        candidates = {p: a for p, a in counts.items() if " " in p and a >= least}
        around = Counter()
        for p, a in candidates.items():
            w = p.split(" ")
            for m in range(2, len(w)):
                for i in range(len(w) - m + 1):
                    inner = " ".join(w[i : i + m])
                    around[inner] = max(around[inner], a)
        for p, a in candidates.items():
            if 100 * around[p] >= 50 * a:
                continue
            w = p.split(" ")
            cuts = [(counts[" ".join(w[:k])], counts[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, p.encode(), l, r))
        out += [(language, rank, p.decode(), -a, l, r, total[language], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases(spark, documents, odd, empty):
    # made-up rows: repeats that overlap, pieces of one word, blanks that are no blanks, and no language
    made = [(None, "A a a a a. b c b c\tb c, x"), ("en", "New York City new york city; New\nYork"), ("en", None)] * 6
    tables = [(documents.select("lang", "text"), 10, 2000), (documents.select("lang", "text"), 3, 50), (spark.createDataFrame(made, "lang string, text string"), 10, 2000), (odd.select(odd.source.alias("lang"), "text"), 2, 5)]
    for docs, least, most in tables:
        got = phrases.collocations(docs, least=least, most=most)
        assert sorted(tuple(r) for r in got.collect()) == plain_phrases([tuple(r) for r in docs.collect()], least=least, most=most)
    assert phrases.collocations(empty, language_column="source").count() == 0
