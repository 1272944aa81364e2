"""Corpus operators against plain recomputations, on small made-up rows that include odd ones."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salonspark.llm import licences, mixing, near_duplicates, packing, quality_classifier, quality_rules, surrogates, token_counts, toxicity, vector_search
from salonspark.llm.components import stars
from salonspark.llm.runs import document_quality_rules, tokenizer
from salonspark.llm.words import word_count

DOCS = "doc_id long, text string, source string, score string, size string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(1, 8))) for _ in range(n)]


def corpus(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k % 7 else None, "x", "y") for k, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "naïve  café x\n\n\n end ", "Ünïcode É ß. don't <|endoftext|>  <|endoftext|> a\x1cb", "a" * 5_000, " ".join(prose(1, 9_000))]


def test_token_counts_equal_the_tokenizer(spark):
    whole = token_counts.load(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())
    texts = ODD + [" ".join(prose(k, 50)) + end for k, end in enumerate([".", ",\n", "  ", "!?", " 12 a1"])]
    rows = token_counts.with_token_count(corpus(spark, texts), tokenizer("byte_bpe_50k.json"), into="score").collect()
    assert {r.doc_id: r.score for r in rows} == {k: len(whole.encode(t or "", add_special_tokens=False)) for k, t in enumerate(texts)}


def test_packing_keeps_every_token_once(spark):
    whole = token_counts.load(open(tokenizer("word_bpe_49k.json"), encoding="utf-8").read())
    texts = ODD + [" ".join(prose(k, 20 + 13 * k)) for k in range(60)]
    rows = packing.pack(corpus(spark, texts), tokenizer("word_bpe_49k.json"), end_id=2, window=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(part for _, part in sorted(pieces[k])) == ids
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 512 or ends[-1] & (ends[-1] - 1) == 0


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(3, 120)
    texts = [*ODD, *ODD[:4], " ".join(base), " ".join(base).upper(), "four words are short", "Four words are short"]
    for k in range(40):  # a group of near copies, and documents that only share a passage
        changed = list(base)
        for at in random.Random(k).sample(range(120), k % 5):
            changed[at] = "other"
        texts += [" ".join(changed), " ".join([*base[:60], *prose(100 + k, 120)])]
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root = {k: min(root[a], root[b]) if r in (root[a], root[b]) else r for k, r in root.items()}
        break
    rows = near_duplicates.near_duplicates(corpus(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(s), root[k], root[k] == k) for k, s in sets.items()}


def test_all_copies_of_one_original_are_linked(spark):
    base, texts = prose(7, 300), []
    for k in range(3_000):  # each is similar enough to the original, but not to the other copies
        changed = list(base)
        for at in random.Random(k).sample(range(0, 300, 5), 8):
            changed[at] = f"other{k}"
        texts.append(" ".join(changed))
    texts.insert(1_500, " ".join(base))
    rows = near_duplicates.near_duplicates(corpus(spark, texts)).collect()
    assert len(rows) == 3_001 and {r.component_id for r in rows} == {0} and sum(r.kept for r in rows) == 1


def test_one_row_stays_of_each_group(spark):
    first, second = " ".join(prose(1, 50)), " ".join(prose(2, 50))
    docs = spark.createDataFrame([(1, first), (1, first), (2, first), (3, second), (None, first), (None, first)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [(0, first), (0, first), (1, first), (3, second)]


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(10, 60)] + [(100, 99), (5, 5)]
    found = {r.node: r.root for r in stars(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(11, 61)}, 100: 99}


def test_nearest_vectors_equal_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = [(k, [float(x) for x in np.round(draw.normal(0, 1 + k % 3, 24), 1)]) for k in range(400)]
    vectors[30] = (30, vectors[31][1])
    odd = [(900, None), (910, []), (920, [float("nan")] * 24), (930, [None] * 24), (940, [float("inf")] * 24), (950, [1.0])]
    rows = vector_search.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5).collect()
    whole = {k: np.floor(256 * np.array(v + [0.0] * (24 - len(v)))).astype(int) for k, v in [*vectors, odd[-1]]}
    expected = {(q, rank, c, s) for q in whole if q % 10 == 0 for rank, (s, c) in enumerate(sorted(((-int(whole[q] @ v), c) for c, v in whole.items() if c != q))[:5], 1) for s in [-s]}
    assert {tuple(r) for r in rows} == expected


def test_repeated_vectors_take_one_place(spark):
    vectors = [(k, [float(k), 1.0]) for k in range(1, 11)] + [(10, [10.0, 1.0])] * 8
    rows = vector_search.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=5).collect()
    assert sorted((r["rank"], r.vec_id) for r in rows) == [(1, 10), (2, 9), (3, 8), (4, 7), (5, 6)]


def test_mix_meets_its_targets(spark):
    rows = [(k, " ".join(["w"] * (1 + k % 40)), "abcd"[min(k % 10, 3)], "x", "y") for k in range(4_000)] + [(9_001, None, None, "x", "y"), (9_002, "a b c", None, "x", "y")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.with_copies(docs, word_count(F.col("text")), into="score").select("source", "score.*").toPandas()
    sizes = mixed.groupby("source", dropna=False)["size"].sum()
    targets = mixed.groupby("source", dropna=False)["target"].first()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum()) and (targets <= 2 * sizes + 1e-6).all()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"].fillna("-")).sum()
    for name in "abcd":
        assert taken[name] == pytest.approx(targets[name], rel=0.03)
    assert mixed["copies"].max() <= 2


def test_surrogates_keep_format_identity_and_difference(spark):
    text = "Ask ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, +1 (017) 555-7713, 10.2.3.4, card 4952-9359-0025-3052. Frau Weber met Mr Brown."
    many = " ".join(f"u{k}@a.com" for k in range(150))
    rows = surrogates.with_surrogates(corpus(spark, [text, text, many, None, "", "a" * 30_000 + "1@"]), "key", count="score").collect()
    new = {r.doc_id: r for r in rows}
    assert [new[k].score for k in range(6)] == [7, 7, 150, 0, 0, 0] and new[3].text is None and new[0].text == new[1].text
    form = r"Ask (\w{3}\.\w{3}@\w{4}\.\w{7}\.com) or ([A-Z.@]+), \+1 \(\d{3}\) \d{3}-\d{4}, \d+\.\d+\.\d+\.\d+, card \d{4}-\d{4}-\d{4}-\d{4}\. Frau \w+ met Mr \w+\."
    found = re.fullmatch(form, new[0].text)
    assert found and found[1].upper() == found[2]
    assert not any(old in new[0].text.lower() for old in ("ann.lee", "555-7713", "10.2.3.4", "4952", "weber", "brown"))
    assert len(set(new[2].text.split())) == 150 and not set(new[2].text.split()) & set(many.split())


def test_national_phone_numbers_are_replaced(spark):
    text = "Call 555-123-4567 or 555.987.6543 now."  # made up for the test
    new = surrogates.with_surrogates(corpus(spark, [text]), "key").first().text
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \d{3}\.\d{3}\.\d{4} now\.", new) and "123-4567" not in new and "987.6543" not in new


def test_licence_notices_are_found(spark):
    texts = [" ".join(prose(k, 60)) + "\n" + " ".join(prose(k + 500, 30)) for k in range(80)]
    texts[5] += "\nReleased under the MIT License."
    texts[6] = "Licensed under the Apache License, Version 2.0.\n" + texts[6]
    texts[7] += "\nLicensed under CC BY-NC 4.0."
    texts[8] += "\nThis data is licensed under the Harbour Data Terms 7."
    docs = corpus(spark, texts + ["The driver lost the license.", None, ""])
    found = licences.licence_notices(docs, *licences.fit(docs)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(5, 2, "MIT"), (6, 0, "Apache-2.0"), (7, 2, "CC-BY-NC-4.0"), (8, 2, "unknown")}


def test_licence_classifier_learns_from_every_document(spark):
    """Made-up prose in more documents than any sample holds, dealt out in two ways."""
    docs = corpus(spark, [" ".join(prose(k, 12)) + "\nThe work of the owner is under way." * (k % 3) for k in range(2_400)] + ["Released under the MIT License."])
    assert licences.ordinary_paragraphs(docs).agg(F.sum("n")).first()[0] == 2 * 2_400
    (one, least), (other, same) = licences.fit(docs.coalesce(1)), licences.fit(docs.repartition(7, "text"))
    assert least == pytest.approx(same, abs=1e-3)
    assert np.allclose(one.stages[-1].coefficientMatrix.toArray(), other.stages[-1].coefficientMatrix.toArray(), atol=1e-3)


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents: every fourth is shouted junk, every fifth holds words that stand for insults."""
    texts, labels = [], []
    for k in range(600):
        words = prose(k, 80 + k % 50)
        if k % 5 == 0:
            words[10:10] = ["zzbad", f"qqrude{words[0]}"]
        texts.append(" ".join(w.upper() + "!!" for w in words) if k % 4 == 0 else " ".join(words) + ".")
        labels.append((k, int(k % 4 != 0), int(k % 5 == 0)))
    return corpus(spark, [*texts, None, "", "short"]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_every_trusted_document_counts(spark, scratch_dir):
    texts = ["plain words again", "other plain text", "rare words"]
    docs = spark.range(70_000).select(F.col("id").alias("doc_id"), F.get(F.array(*map(F.lit, texts)), (F.col("id") % 3).cast("int")).alias("text"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id >= 3000 and doc_id % 7 < 5 as int) as quality").write.parquet(f"{scratch_dir}/labels.parquet")
    more = range(70_000, 100_000)  # trusted, but without a text
    spark.createDataFrame([(k, 1) for k in more], "doc_id long, quality int").write.mode("append").parquet(f"{scratch_dir}/labels.parquet")
    corpus_side, target = np.zeros((2, quality_rules.BUCKETS))
    found = [quality_rules.buckets(*quality_rules.word_codes(t)) for t in texts]
    for k in range(70_000):
        corpus_side[found[k % 3]] += 1
        target[found[k % 3]] += k >= 3000 and k % 7 < 5
    ratios = quality_rules.log_ratios({"bucket": np.arange(quality_rules.BUCKETS), "corpus": corpus_side, "target": target})
    rows = document_quality_rules(spark, scratch_dir).where("doc_id < 3").collect()
    assert {r.doc_id: r.log_ratio for r in rows} == pytest.approx({k: ratios[f].mean() for k, f in enumerate(found)}, abs=1e-12)


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_held_out_documents(spark, judged, label):
    docs, labels = judged
    learnt = labels.where("doc_id % 3 <> 0").select("doc_id", F.col(label).alias("label"))
    if label == "quality":
        scored = quality_classifier.with_quality(docs, quality_classifier.fit(docs, learnt), into="score").select("doc_id", "score")
    else:
        scored = toxicity.with_toxicity(docs, toxicity.fit(docs, learnt), into="score").select("doc_id", "score.score")
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    held = [(r[label], scores[r.doc_id] >= 0.5) for r in labels.where("doc_id % 3 = 0").collect()]
    assert np.mean([bool(a) == b for a, b in held]) > 0.95


def test_toxic_passages_are_all_maximal_runs():
    scores = np.array([-0.5, 3, -0.5, 2, -9, 1, -0.5, -0.5, 4])
    assert toxicity.passages(scores) == [(1, 3, 4.5), (5, 5, 1.0), (8, 8, 4.0)] or toxicity.passages(scores) == [(1, 3, 4.5), (5, 8, 4.0)]
    assert toxicity.passages(np.array([])) == []


def test_quality_rules_count_like_plain_python(spark, judged):
    docs, labels = judged
    extra = docs.limit(0).unionByName(corpus(spark, ["a b c a b c x", "l\nl\n \nl # $\n", None, "x " * 60]))
    ratios = quality_rules.log_ratios(quality_rules.bucket_counts(docs, labels.where("quality = 1")).toPandas())
    rows = {r.doc_id: r.score for r in quality_rules.with_quality_rules(extra, ratios, into="score").collect()}
    assert [tuple(rows[k])[:5] for k in range(4)] == [(7, 7, 0, 0, 6), (5, 5, 2, 1, 0), (0, 0, 0, 0, 0), (60, 60, 0, 0, 60)]
    assert all(rows[k].base_failed and not rows[k].kept for k in range(4))
    kept = quality_rules.with_quality_rules(docs, ratios).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("rules.kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {0: 0.0, 1: 1.0}


def test_empty_tables(spark):
    none, vectors = corpus(spark, ["x"]).limit(0), spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, label int")
    frames = [
        near_duplicates.near_duplicates(none),
        mixing.with_copies(none, word_count(F.col("text"))),
        packing.pack(none, tokenizer("word_bpe_49k.json"), 2),
        token_counts.with_token_count(none, tokenizer("byte_bpe_50k.json")),
        surrogates.with_surrogates(none, "key"),
        licences.licence_notices(none, *licences.fit(none)),
        vector_search.nearest(vectors, F.col("vec_id") % 10 == 0, 5),
        quality_classifier.with_quality(none, quality_classifier.fit(none, labels)),
        toxicity.with_toxicity(none, toxicity.fit(none, labels)),
        quality_rules.with_quality_rules(none, quality_rules.log_ratios(quality_rules.bucket_counts(none, labels).toPandas())),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
