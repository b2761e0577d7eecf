"""Near words and usual forms against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from clickpath.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_word_counts(spark):
    docs = spark.createDataFrame([(1, "Straßen, STRAßEN× Élan élan 9abcdefgh"), (2, None), (1, "abcdefgh ABCDEFGH"), (3, "")], "n long, text string")
    found = {r.word: r.n for r in spelling.word_counts(docs, min_letters=4, min_count=1).collect()}
    assert found == {"straßen": 1, "straßen×": 1, "Élan": 1, "élan": 1, "abcdefgh": 3}
    assert spelling.word_counts(docs).select("word").collect() == [("abcdefgh",)]


def test_forms_equal_brute_force(spark):
    draw = random.Random(12)
    words = {"".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(700)}
    long = "xyz" * 2000
    words |= {"a" * n for n in range(7, 30)} | {long, "q" + long[1:], long + "x", long[:3000] + "ÿ" + long[3000:], long[:50] + long[51:]}
    counts = {word: draw.choice([2, 3, 20, 30, 300, 3000]) for word in words}
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    wanted = {word: (counts[word], len(near[word]), forms[word], counts.get(forms[word]), root(word)) for word in words}
    found = spelling.usual_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(words)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == wanted
    assert len(Counter(root(word) == word for word in words)) == 2


def test_no_words(spark):
    assert spelling.usual_forms(spark.createDataFrame([], "word string, n long")).collect() == []
    assert [tuple(r) for r in spelling.usual_forms(spark.createDataFrame([("lonely words", 2)], "word string, n long")).collect()] == [("lonely words", 2, 0, None, None, "lonely words")]
