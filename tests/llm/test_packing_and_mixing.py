"""Packing as an exact round trip; mixing by its promises."""

import os
import random
import struct
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemill.llm import mixing, packing
from tidemill.llm.common import word_count


def test_packing_is_a_round_trip(odd, documents, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    for docs in (odd, documents):
        rows = packing.pack(docs, tokenizer, open_sequences=4).collect()
        sequences, texts = defaultdict(list), defaultdict(list)
        for r in rows:
            ids = struct.unpack(f"<{r.length}I", r.ids)
            sequences[r.sequence_id].append((r.offset, r.length))
            texts[r.doc_id].append((r.piece, r.start, ids))
        for places in sequences.values():
            ends = 0
            for offset, length in sorted(places):
                assert offset == ends
                ends += length
            assert ends <= 2048
        want = Counter((r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 0) for r in docs.collect())
        for key, copies in Counter(k for k, *_ in want.elements()).items():
            whole = next(w[1:] for w in want if w[0] == key)
            pieces = sorted(texts[key])
            assert len(pieces) == copies * -(-len(whole) // 2048)
            assert all(ids == whole[start : start + 2048] and start == piece * 2048 for piece, start, ids in pieces)
        total = sum(r.length for r in rows)
        assert len(sequences) <= 1.05 * total / 2048 + 1


def test_special_tokens_and_odd_words(tokenizer):
    plain, fast = Tokenizer.from_file(tokenizer), packing.WordTokenizer(tokenizer)
    for text in ("<|endoftext|> x<|startoftext|>", "<|ENDOFTEXT|>", "don't stop,now!!! a.b.", "é ́x İI ΑΣ", "a b\x1cc\x85d", "1,234.5"):
        assert fast.ids(text) == struct.pack(f"<{len(i := plain.encode(text, add_special_tokens=False).ids)}I", *i)


def test_any_mix_of_characters_gets_the_tokenizers_ids(tokenizer):
    """Made-up words of letters with and without accents, digits, marks, contractions, other scripts and odd blanks."""
    plain, fast = Tokenizer.from_file(tokenizer), packing.WordTokenizer(tokenizer)
    rng = random.Random(4)
    parts = ["a", "Zug", "é", "É", "e\u0301", "ñ", "Ö", "ß", "İ", "ǅ", "'s", "'LL", "'", "1", "23", "½", "²", "&&&", ".", "…", "-", "\u00ad", "\u00a0", "\x1c", "\x85", "\x00", "\x7f", "Σ", "σας", "Привет", "Ё", "漢字", "🙂", "\u200b", " ", "\n", "`", "´", "ª", "µ", "×", "\u0345", "ŉ"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 6)))
        ids = plain.encode(text, add_special_tokens=False).ids
        assert fast.ids(text) == struct.pack(f"<{len(ids)}I", *ids), ascii(text)


def test_vocabularies_that_mind_blanks_or_case(tokenizer):
    other = os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json")
    plain, fast = Tokenizer.from_file(other), packing.WordTokenizer(other)
    for text in ("Hello  hello World", " \n x", ""):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert fast.ids(text) == struct.pack(f"<{len(ids)}I", *ids)


def test_open_sequences_fill_the_tightest_and_close_the_fullest():
    space = packing.OpenSequences(10, most=2)
    assert space.place(6) == (0, 0, [])
    assert space.place(7) == (1, 0, [])
    assert space.place(2) == (1, 7, [])
    assert space.place(4) == (0, 6, [0])
    assert space.place(5) == (2, 0, [])
    assert space.place(8) == (3, 0, [1])


def test_targets_reshare_what_is_over():
    got = mixing.capped_targets({"b": 100, "a": 10, None: 50})
    assert got["a"] == 20 and abs(sum(got.values()) - 240) < 1e-9
    assert got[None] == 100 and abs(got["b"] - 120) < 1e-9
    assert mixing.capped_targets({"a": 0}) == {"a": 0}


def test_flow_prefers_fresh_text():
    taken = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 15, "b": 7}, 2)
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 2}  # nothing twice while the shared text can fill both
    assert mixing.route({("a",): 10}, {"a": 15}, 2) == {("a",): 15}


def test_flow_is_the_cheapest_of_all():
    """Every way to divide a few words among two sources is tried."""
    rng = random.Random(5)
    for _ in range(60):
        capacity = {("a",): rng.randint(0, 3), ("b",): rng.randint(0, 3), ("a", "b"): rng.randint(0, 3)}
        quota, copies = {"a": rng.randint(0, 7), "b": rng.randint(0, 7)}, 2
        cost = lambda taken: sum(max(0, n - capacity[s]) for s, n in taken.items())  # of second copies
        best = (0, 0)
        for a, b, to_a, to_b in product(*[range(copies * capacity[s] + 1) for s in (("a",), ("b",), ("a", "b"), ("a", "b"))]):
            if a + to_a <= quota["a"] and b + to_b <= quota["b"] and to_a + to_b <= copies * capacity["a", "b"]:
                best = min(best, (-(a + b + to_a + to_b), cost({("a",): a, ("b",): b, ("a", "b"): to_a + to_b})))
        taken = mixing.route(capacity, quota, copies)
        assert (-sum(taken.values()), cost(taken)) == best and all(0 <= n <= copies * capacity[s] for s, n in taken.items())


def test_mix_meets_its_targets(odd, empty, documents):
    mix = lambda docs: mixing.mix(docs, F.array("source"), word_count(F.col("text")))
    for docs in (odd, documents):
        rows = mix(docs).select("source", "doc_id", "mixed.*").collect()
        assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(3)).select("source", "doc_id", "mixed.*").collect()))
        assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
        for s in {r.source for r in rows}:
            own = [r for r in rows if r.source == s]
            taken = sum(r.size * r.copies for r in own)
            assert sum(r.size for r in own) == own[0].source_size[0]
            assert abs(taken - own[0].target[0]) <= max(r.size for r in own)
    assert mix(empty).count() == 0


def test_nothing_to_pack(empty, tokenizer):
    assert packing.pack(empty, tokenizer).count() == 0
