"""Fingerprints, near-duplicates, shards and quality against brute force on small rows."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from clickpath.llm import phrases, quality_model, quality_rules, sharding, simhash, text_stats


def test_versions_share_their_parse():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ("".join(draw.choices("ab c", k=draw.randrange(40))) for _ in "ab")
        b = a[: draw.randrange(40)] + b
        assert phrases.fingerprint_versions(a, b) == (phrases.fingerprint(a), phrases.fingerprint(b))


def phrases_by_tree(text: str) -> set[str]:
    """The phrases that a parser finds which walks a tree of those before, one letter at a time."""
    tree: dict = {}
    found, node, phrase = set(), tree, ""
    for letter in text:
        phrase += letter
        if letter in node:
            node = node[letter]
        else:
            node[letter] = {}
            found.add(phrase)
            node, phrase = tree, ""
    return found


def test_phrases_and_their_likeness():
    draw = random.Random(9)
    assert phrases_by_tree("aababcab") == {"a", "ab", "abc"}
    for _ in range(40):
        a = "".join(draw.choices("abcd ", k=3000))
        at = draw.randrange(3000)
        b = a[:at] + "".join(draw.choices("abcd ", k=3000 - at))
        found: set[str] = set()
        phrases.parse(a, found)
        assert found == phrases_by_tree(a)
        other = phrases_by_tree(b)
        marks = [phrases.fingerprint(text) for text in (a, b)]
        equal = sum(marks[0][n : n + phrases.DIGITS] == marks[1][n : n + phrases.DIGITS] for n in range(0, len(marks[0]), phrases.DIGITS))
        # 64 hashes estimate the share of common phrases with a standard error of 0.0625 at most.
        assert equal / phrases.HASHES == pytest.approx(len(found & other) / len(found | other), abs=0.27)


def test_fingerprints_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, "same", "old"), (1, "same", "old"), (None, None, None)], "doc_id long, text string, mark string")
    marked = phrases.fingerprint_columns(docs, {"mark": "text"})
    assert sorted((str(r.doc_id), r.mark) for r in marked.collect()) == [("1", phrases.fingerprint("same"))] * 2 + [("None", phrases.fingerprint(""))]
    assert phrases.fingerprint_columns(docs.limit(0), {"mark": "text"}).collect() == []


def test_large_phrase_sets_stay_apart():
    a, b = (phrases.minimum_hashes({f"{name}{n}" for n in range(2_000_000)}) for name in "ab")
    assert sum(a[at : at + phrases.DIGITS] == b[at : at + phrases.DIGITS] for at in range(0, len(a), phrases.DIGITS)) <= 1


def test_fingerprints_tell_versions_from_strangers(spark):
    draw = random.Random(2)
    text, other = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(300)) for _ in "ab")
    docs = spark.createDataFrame([(1, text, text[:1500] + other[1500:], other), (2, None, "", text)], "doc_id long, a string, b string, c string")
    marked = phrases.fingerprint_columns(docs, {"x": "a", "y": "b", "z": "c"})
    like = {r.doc_id: r for r in marked.select("doc_id", phrases.likeness(F.col("x"), F.col("y")).alias("y"), phrases.likeness(F.col("x"), F.col("z")).alias("z")).collect()}
    assert like[1].y > like[1].z + 0.3
    assert like[2].y == 1.0 and like[2].z == 0.0


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{n}" for n in range(50)]
    texts: list = [None, "", " \t", "One", "one"]
    for _ in range(12):
        base = draw.choices(words, k=120)
        texts += [" ".join([*base[:at], "new", *base[at:]]) for at in draw.sample(range(120), 6)] + [" ".join(base)]
    rows = [(n * 3, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, component_id string")
    marks = {n: simhash.fingerprint((text or "").encode()) & (2**64 - 1) for n, text, _ in rows}
    group = {n: n for n in marks}
    for _ in marks:
        group = {a: min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {n: (f"{marks[n]:016x}", group[n]) for n in marks}
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


def test_small_tiles_find_the_same_links(spark):
    base = 0x0123456789ABCDEF
    marks = sorted({base ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(0, 64, 5)})
    frame = spark.createDataFrame([(m - 2**64 if m >= 2**63 else m,) for m in marks], "fingerprint long")
    from clickpath.llm.components import connected_components

    whole = connected_components(simhash.near_links(frame)).select("root").distinct().count()
    tiled = connected_components(simhash.near_links(frame, tile=8)).select("root").distinct().count()
    assert whole == tiled == 1


@pytest.mark.parametrize("n", [0, 5, 403])
def test_shards_have_exact_sizes(spark, n):
    rows = spark.range(n).select((F.col("id") % 7).alias("a"), F.lit(None).cast("string").alias("shard"))
    placed = sharding.shuffle_into_shards(rows, 4, seed=3, block_rows=50)
    slots = collections.defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == n
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {len(slots[j]) - n // 4 for j in range(4)} <= {0, 1}
    assert collections.Counter(r.a for r in placed.collect()) == collections.Counter(x % 7 for x in range(n))


def test_drawn_counts_follow_the_hypergeometric_law(spark):
    long = lambda x: F.lit(x).cast("long")
    drawn = sharding.hypergeometric(long(50), long(20), long(10), sharding.uniform(5, F.col("id")))
    counts = [r.n for r in spark.range(20_000).select(drawn.alias("n")).collect()]
    mean = sum(counts) / len(counts)
    variance = sum((x - mean) ** 2 for x in counts) / len(counts)
    assert mean == pytest.approx(4, abs=0.05)
    assert variance == pytest.approx(10 * 0.4 * 0.6 * 40 / 49, rel=0.05)


def test_repeated_words_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(30))) for _ in range(80)] + [None, "", "a a a a", "a\n\na\n a"]
    frame = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    words = text_stats.words(F.col("text"))
    for r in frame.select("text", text_stats.repeated_words(words).alias("found"), text_stats.repeated_lines(text_stats.lines(F.col("text"))).alias("lines")).collect():
        split = (r.text or "").split()
        windows = [tuple(split[i : i + 3]) for i in range(len(split) - 2)]
        covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert r.found == len(covered), r.text
        lines = [line for line in (r.text or "").split("\n") if line.strip()]
        assert r.lines == len(lines) - len(set(lines))


def sample_documents(spark):
    """Plain prose, and junk of four kinds made up for the test."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("aeiourstln", k=draw.randint(2, 9)))
    rows = []
    for n in range(240):
        words = [word() for _ in range(draw.randint(60, 200))]
        kind = n % 6
        junk = {0: [w.upper() + "!!" for w in words], 1: [w + "%%%" for w in words], 2: [w for w in words[:9] for _ in range(20)], 3: [x for w in words for x in (w, "|")]}
        rows.append((n, " ".join(junk.get(kind, words)), int(kind > 3), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, n_words string")


def test_rules_keep_prose_and_reject_junk(spark):
    docs = sample_documents(spark)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r.doc_id for r in docs.where("label = 1").orderBy("doc_id").collect()]
    assert quality_rules.keep_good(docs.limit(0)).collect() == []


def test_short_texts_stay_unless_a_length_is_asked_for(spark):
    texts = [None, "", " \n", "Rain", "The ferry leaves at nine.", "$ % # & * |"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert sorted(r.text for r in quality_rules.keep_good(docs).collect()) == ["Rain", "The ferry leaves at nine."]
    assert [r.text for r in quality_rules.keep_good(docs, min_words=5).collect()] == ["The ferry leaves at nine."]


def test_classifier_on_held_out_documents(spark):
    docs = sample_documents(spark)
    labels = docs.where("doc_id % 4 <> 2").select("doc_id", "label").unionByName(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int"))
    model = quality_model.fit_on_labels(docs, labels)
    scored = docs.where("doc_id % 4 = 2").select("label", model.score(F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.7) == bool(r.label) for r in scored) >= 0.95 * len(scored)
    kept = quality_model.keep_good(docs.unionByName(docs), model)
    assert kept.columns == docs.columns and kept.count() == 2 * quality_model.keep_good(docs, model).count()
    assert quality_model.keep_good(docs.limit(0), model).collect() == []
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(model.score(F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in empty)


def test_classifier_without_both_labels(spark):
    docs = sample_documents(spark)
    nothing = quality_model.fit_on_labels(docs, docs.select("doc_id", "label").limit(0))
    assert docs.select(nothing.score(F.col("text")).alias("score")).first().score == pytest.approx(0.5)
