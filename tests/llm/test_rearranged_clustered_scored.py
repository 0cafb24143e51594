"""Fill-in-the-middle, centroid clustering and language model scores against brute force.

All texts and vectors are made up for the tests, odd ones among them.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tradebook.llm import centroid_clustering, fill_in_middle, jobs, lm_scoring

DOCS = "doc_id long, text string, lang string, n long, score double, form string, word string, point string"
SYLLABLES = ["ka", "ro", "mi", "tes", "un", "dor", "va", "li"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_text(seed: int, words: int) -> str:
    """Words of one of two invented languages, which share no syllables."""
    rng = random.Random(seed)
    own = SYLLABLES[:4] if seed % 2 else SYLLABLES[4:]
    return " ".join("".join(rng.choices(own, k=rng.choice([1, 1, 2, 3]))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    odd = [None, "", " \n\t ", "x", "<P>", "a<S>b", "tail <M", "<", "é東京🎉 mixed ÉCOLE", "a\x1cb\x0bc", "w" * 70_000,
           "same text", "same text", " line", "a\x00b"]
    return odd + [made_up_text(i, 120) for i in range(120)] + [made_up_text(7, 60_000)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    """The texts as ``documents``, with columns whose names the operators use themselves."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", 5, 0.5, "form", "word", "point") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    vectors = [(i, [random.Random(i // 2).uniform(-3, 3) for _ in range(64)]) for i in range(130)]
    vectors += [(200, None), (201, []), (202, [1.0] * 63), (203, [None] + [1.0] * 63), (204, [float("nan")] * 64),
                (205, [float("inf")] * 64), (206, [0.0] * 64), (207, [-0.001] * 64), (206, [0.0] * 64)]
    spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, cluster int") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_texts_are_cut_and_restored(spark, tables, texts):
    found = {r["doc_id"]: r for r in jobs.fill_in_middle_texts(spark, tables).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        n, hashed = len(text), digest(f"1:{i}")
        h1, h2, h3, h4 = (int(hashed[8 * k:8 * k + 8], 16) for k in range(4))
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected = ("plain", None, None, digest(text))
        elif h4 % 100 < 20:
            expected = ("spm", a, b - a, digest(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            expected = ("psm", a, b - a, digest(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
        assert tuple(found[i]) == (i, n, *expected, digest(text))
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_clusters_match_whole_number_arithmetic(spark, tables):
    kept = []
    for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect():
        vector = r["embedding"]
        if vector and len(vector) == 64 and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((r["vec_id"], [math.floor(256 * x) for x in vector]))
    centroids = [p for _, p in sorted(kept, key=lambda v: (digest(f"2:{v[0]}"), v[1]))[:40]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), i) for i, c in enumerate(centroids))
                for _, p in kept]

    for _ in range(5):
        found = assign()
        for i in range(40):
            own = [p for (_, p), (_, cluster) in zip(kept, found, strict=True) if cluster == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    inertia = Counter()
    for distance, cluster in found:
        inertia[cluster] += distance
    expected = [(vec_id, cluster, distance, inertia[cluster], inertia.total(), digest(",".join(map(str, centroids[cluster]))))
                for (vec_id, _), (distance, cluster) in zip(kept, found, strict=True)]
    assert sorted(map(tuple, jobs.embedding_clusters(spark, tables).collect())) == sorted(expected)


def test_few_and_no_vectors_cluster(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [0.5, 1.0]), (None, [2.0, -1.0]), (3, [1e300, 0.0])], schema)
    found = centroid_clustering.cluster_vectors(few, dimensions=2).collect()
    assert {(r["vec_id"], r["distance"]) for r in found} == {(1, 0), (None, 0)}
    assert centroid_clustering.cluster_vectors(spark.createDataFrame([], schema), dimensions=2).count() == 0


def test_language_model_counts_and_scores(spark, tables, texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), "\n"] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for words, held in zip(split, held_out, strict=True) if not held for w in words)
    total = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    found = {r["doc_id"]: r for r in jobs.language_model_scores(spark, tables).collect()}
    assert len(found) == len(texts)
    for i, words in enumerate(split):
        known = sum(w in counts for w in words)
        assert tuple(found[i])[:5] == (i, held_out[i], len(words), known, counts.total())
        assert found[i]["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.1) - total for w in words))
    # Held-out texts are likelier once the words before each word count.
    held = [r for i, r in found.items() if held_out[i] and r["n_tokens"] > 100]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_probabilities_of_the_next_word_add_up_to_one(spark, monkeypatch):
    """Over all known words, the end and one unknown word for each unit; also where most words are looked up in Spark."""
    monkeypatch.setattr(lm_scoring, "SENT_WORDS", 20)
    corpus = spark.createDataFrame([(made_up_text(i, 50),) for i in range(40)], "text string")
    model = lm_scoring.fit_language_model(corpus)
    known = {bytes(r["word"]).decode() for r in model.word_counts.collect()} - {""}
    assert len(model.vocabulary.places) < len(known)
    start = made_up_text(3, 5)
    unknown, tried = {}, 0
    while len(unknown) < lm_scoring.SHARED_UNITS:
        word, tried = f"{chr(0x100 + tried)}x", tried + 1
        unknown.setdefault(lm_scoring.shared_unit(word.encode()), word)
    longer = [start, *(f"{start} {w}" for w in sorted(known) + list(unknown.values()))]
    docs = spark.createDataFrame(list(enumerate(longer)), "doc_id long, text string")
    end_after = {}
    network, vocabulary = model.network, model.vocabulary
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, model).collect()}
    log_units = [math.log10(t + 0.1 * (n + 1)) for t, n in zip(vocabulary.unit_tokens, vocabulary.unit_words, strict=True)]

    def of_units(text: str, end: bool) -> float:
        _, _, units, _ = vocabulary.read([text])
        return float(network.log_probabilities([units if end else units[:-1]])[0]) / math.log(10)

    end_share = math.log10(model.word_counts.where("word = x''").first()["count"] + 0.1)
    end_unit = vocabulary.read([""])[2][0]
    for i, text in enumerate(longer):
        end_after[i] = of_units(text, True) - of_units(text, False) + end_share - log_units[end_unit]
    before = scores[0] - end_after[0]
    total = 10 ** end_after[0] + sum(10 ** (scores[i] - end_after[i] - before) for i in range(1, len(longer)))
    # Units of single words keep a little for unknown words that no text can show.
    assert 0.97 < total <= 1.0001


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert fill_in_middle.fill_in_middle(none).count() == 0
    model = lm_scoring.fit_language_model(none)
    assert lm_scoring.score_texts(none, model).count() == 0
    row = lm_scoring.score_texts(spark.createDataFrame([(None, "new words")], "doc_id long, text string"), model).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
