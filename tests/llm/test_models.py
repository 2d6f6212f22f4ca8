import random

import numpy as np
from veilink.llm.languages import LanguageScorer, build_model
from veilink.llm.neighbours import SmallWorld
from veilink.llm.quality import fit_lines, forward_backward


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    counts, links = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    evidence = rng.normal(size=8)
    got = 1 / (1 + np.exp(-sum(forward_backward(evidence, counts, links))))
    start = 0
    for n in counts:
        own, total, good = evidence[start : start + n], 0.0, np.zeros(n)
        for code in range(2**n):
            labels = np.array([code >> i & 1 for i in range(n)])
            weight = np.exp(own @ labels + sum(links[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * labels
        assert np.allclose(got[start : start + n], good / total)
        start += n


def test_quality_on_texts_not_seen_in_fitting():
    rng = random.Random(5)

    def text(good):
        # Invented lines: words, or words drowned in signs.
        end = "" if good else "###"
        lines = [[rng.choice(["river", "stone", "walks", "light"]) + end for _ in range(12)] for _ in range(rng.randint(1, 8))]
        return "\n".join(map(" ".join, lines))

    labels = [i % 2 for i in range(120)]
    field = fit_lines([text(g) for g in labels], labels)
    scores = [r["score"] for r in field.score([text(1), text(0), ""]).to_pylist()]
    assert scores[0] > 0.9 and scores[1] < 0.1 and 0 <= scores[2] <= 1


def test_languages_by_words_then_by_grams():
    model = build_model([("de", "und", 50), ("de", "nicht", 9), ("en", "and", 50), ("en", "thing", 9), ("de", "in", 5), ("en", "in", 5)])
    found = LanguageScorer(model).score(["und nicht", "and", "things", "", "12 !", "in"]).to_pylist()
    assert [r["lang"] for r in found] == ["de", "en", "en", "und", "und", "de"]
    assert found[3]["score"] == 0 and all(0 <= r["score"] <= 1 for r in found)
    assert LanguageScorer(build_model([])).score(["word"]).to_pylist() == [{"lang": "und", "score": 0.0}]


def test_graph_finds_the_nearest():
    vectors = np.random.default_rng(2).normal(size=(800, 16)).astype(np.float32)
    graph, hits = SmallWorld.build(vectors), 0
    for query in vectors[::20]:
        nearest = np.argsort(((vectors - query) ** 2).sum(1))[:10]
        hits += len(set(nearest) & set(graph.search(query)[:10]))
    assert hits / 400 >= 0.95
