"""Vector codes, best-fit packing and spelling variants against plain recomputations on small made-up rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salonspark.llm import best_fit, spelling, token_counts, vector_codes
from salonspark.llm.runs import tokenizer

ODD_TEXTS = [None, "", " \n\t ", "one", "naïve  café x\n\n\n end ", "don't <|endoftext|>  <|endoftext|> a\x1cb", "a" * 5_000, "Größe 12.5, " * 900, "a" + "\n" * 300_000]


def plain_codebooks(rows, rounds):
    """Codebooks, codes and errors by loops over Python numbers."""
    books = [[row[part] for row in rows[:16]] for part in range(8)]
    near = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for row in rows:
                groups[near(row[p], book)[1]].append(row[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    found = [[near(part, book) for part, book in zip(row, books)] for row in rows]
    return books, [(bytes(k for _, k in f), sum(d for d, _ in f)) for f in found]


@pytest.mark.parametrize("size", [1.0, 3e4])  # the larger numbers need several limbs
def test_vector_codes_equal_plain_loops(spark, size):
    draw = random.Random(4)
    vectors = [[draw.choice([-1, 1]) * draw.random() * size for _ in range(16)] for _ in range(150)]
    vectors += vectors[:20] + [[0.0] * 16] * 3
    odd = [None, [None] + [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    rows = [(k, v, "x", "y") for k, v in enumerate([*odd, *vectors])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, error string").repartition(5)
    books, expected = plain_codebooks([np.floor(np.float32(v).astype(float) * 4096).astype(int).reshape(8, 2).tolist() for v in vectors], 6)
    codebooks = vector_codes.fit(table)
    assert codebooks.tolist() == books
    found = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.vector_codes(table, codebooks).collect()}
    assert found == dict(enumerate(expected, len(odd)))


def test_limbs_multiply_exactly():
    draw = np.random.default_rng(1)
    one, other = draw.integers(-(1 << 27), 1 << 27, (2, 30, 40)), draw.integers(-(1 << 27), 1 << 27, (2, 40, 7))
    assert (vector_codes.products(one, other) == one @ other).all()


def test_vector_codes_of_few_short_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (None, []), (1, [1.0])], schema)
    codebooks = vector_codes.fit(few)
    assert codebooks.shape == (8, 3, 1)
    assert [r.error for r in vector_codes.vector_codes(few, codebooks).collect()] == [0, 0, 0]
    empty = few.limit(0)
    assert vector_codes.vector_codes(empty, vector_codes.fit(empty)).count() == 0


def packed_rows(spark, texts, limits):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    rows = best_fit.pack(docs, tokenizer("byte_bpe_50k.json"), 2, limits).collect()
    whole = token_counts.load(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        assert r.offset == sum(sequences[r.sequence_id])
        sequences[r.sequence_id].append(r.length)
    for k, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        parts = sorted(pieces[k])
        assert b"".join(p for _, _, p in parts) == ids
        assert [n for n, _, _ in parts] == list(range(-(-len(ids) // 4 // limits.longest)))
        assert all(len(p) == 4 * limits.longest for _, _, p in parts[1:])
    return list(sequences.values())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_tokens_and_every_limit(spark, rule):
    draw = random.Random(2)
    texts = ODD_TEXTS + [" ".join("ab" * draw.randint(1, 9) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    limits = best_fit.Limits(256, documents=5, attention=30_000, rule=rule)
    for lengths in packed_rows(spark, texts, limits):
        assert sum(lengths) <= 256 and len(lengths) <= 5 and sum(n * n for n in lengths) <= 30_000


def test_best_fit_wastes_little(spark):
    draw = random.Random(3)
    texts = [" ".join("word" for _ in range(draw.randint(1, 1500))) for _ in range(400)]
    sequences = packed_rows(spark, texts, best_fit.Limits(1024))
    assert max(map(sum, sequences)) <= 1024
    assert len(sequences) <= 1.02 * sum(map(sum, sequences)) / 1024 + 2


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_spelling_variants_equal_all_pairs(spark):
    draw = random.Random(7)
    letters = "abné"
    stems = ["".join(draw.choice(letters) for _ in range(draw.randint(6, 8))) for _ in range(60)]
    words = ["wanderings"] * 200 + ["wandering"] * 30 + ["wanderin"] * 5  # a chain of two steps
    for stem in stems:
        words += [stem] * draw.choice([5, 30, 200])
        for _ in range(4):
            k = draw.randrange(len(stem))
            words += [stem[:k] + draw.choice(["", draw.choice(letters), stem[k] + draw.choice(letters)]) + stem[k + 1 :]] * draw.choice([1, 5, 6, 40])
    draw.shuffle(words)
    texts = [" ".join(words[k : k + 50]).upper().replace("É", "é") + "!" for k in range(0, len(words), 50)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "short ×÷"]], "text string, word string").repartition(6)
    counts = {w: n for w, n in Counter(words).items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert rows == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert rows["wanderin"][:2] == ("wandering", "wanderings")


def test_spelling_variants_of_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("few words",)], "text string")).count() == 0


def test_frequent_pretokens_with_empty_partitions(spark):
    docs = spark.createDataFrame([(k, "two words") for k in range(3)], "doc_id long, text string").repartition(12)
    rows = token_counts.with_token_count(docs.where(F.col("doc_id") < 2), tokenizer("byte_bpe_50k.json")).collect()
    assert [r.n_tokens for r in rows] == [2, 2]
