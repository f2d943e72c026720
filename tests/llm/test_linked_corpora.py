"""Manifest proofs, similar texts and phrases against plain Python on rows that the tests make up."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsgauge.llm import families, manifest, phrases, similar_texts

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def proofs(nodes):
    """The root over some digests, and for each its siblings by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            path.append(("".join(run[:place % 3]), "".join(run[place % 3 + 1:])))
        places = [place // 3 for place in places]
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected_manifest(rows):
    by_source = defaultdict(list)
    for row in rows:
        leaf = digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))
        by_source[row[1]].append((row[0], leaf))
    sources = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = [proofs([leaf for _, leaf in sorted(by_source[source], key=lambda one: (one[0] is not None, *one))])
             for source in sources]
    root, above = proofs([top for top, _ in trees])
    for source, (top, paths), rest in zip(sources, trees, above, strict=True):
        leaves = sorted(by_source[source], key=lambda one: (one[0] is not None, *one))
        for (doc_id, leaf), path in zip(leaves, paths, strict=True):
            yield doc_id, leaf, top, root, [a for a, _ in path + rest], [b for _, b in path + rest]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_proves_every_document(spark, monkeypatch, levels):
    """A source of over a third of all rows, lone documents, missing values and repeated ids."""
    monkeypatch.setattr(manifest, "BAND_LEVELS", levels)
    monkeypatch.setattr(manifest, "TASK_NODES", 10)
    sources = ["big"] * 40 + ["", None, "one", "Zoë", "small", "small", "small", "four"] * 5
    rows = [(i, source, "en", None if i % 7 else i, f"text {i}\nÄ") for i, source in enumerate(sources)]
    rows += [(3, "big", "en", 1, "another text"), (None, "big", None, None, None), (90, "big", None, 0, "")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = manifest.dataset_manifest(documents, {"root": F.lit("a name that clashes"), "length": F.length("text")})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "before", "after", "root", "length"]
    found = found.toDF("doc_id", "leaf", "subroot", "root", "before", "after", "kept", "length")
    got = [tuple(row) for row in found.drop("kept", "length").collect()]
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(got, key=key) == sorted(expected_manifest(rows), key=key)
    folded = found.select((manifest.folded_root(F.col("leaf"), F.col("before"), F.col("after")) == F.col("root")).alias("ok"))
    assert folded.where("ok").count() == len(rows)
    forged = manifest.folded_root(F.sha2(F.lit("forged"), 256), F.col("before"), F.col("after"))
    assert found.where(forged == F.col("root")).isEmpty()


def test_manifest_of_nothing_and_of_one(spark):
    one = spark.createDataFrame([(5, None, None, None, None)], SCHEMA)
    row = manifest.dataset_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:5----") and row["before"] == row["after"] == []
    assert manifest.dataset_manifest(one.limit(0)).isEmpty()


def expected_phrases(rows, min_count, absorbed_percent=100):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        frequent = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= min_count}
        inside = {phrase[i:i + k] for phrase, a in frequent.items() for k in range(2, len(phrase))
                  for i in range(len(phrase) - k + 1) if 100 * a >= absorbed_percent * n[phrase[i:i + k]]}
        for phrase in frequent.keys() - inside:
            a = n[phrase]
            score, cut = min((1000 * a * totals[lang] // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
            yield lang, " ".join(phrase), a, n[phrase[:cut]], n[phrase[cut:]], totals[lang], score


@pytest.mark.parametrize("absorbed_percent", [60, 100])
def test_phrases_match_a_plain_count(spark, monkeypatch, absorbed_percent):
    """Few words, so that phrases repeat, overlap themselves and tie."""
    monkeypatch.setattr(phrases, "STRETCH_BYTES", 2_000)
    monkeypatch.setattr(phrases, "TASK_GROUPS", 500)
    rng = random.Random(5)
    text = lambda words, n: "".join(rng.choice(words) + rng.choice([" ", " ", " \t", " ", ", ", ".", "\n", "\r "]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(["Red", "red", "fox", "déjà", "VU", "a\x1cb"], rng.randrange(60))) for _ in range(60)]
    rows += [("en", None), ("fr", ""), ("fr", ".,;"), ("en", "ha " * 300), ("en", "ha " * 300), ("xx", "once only")]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = phrases.mine_phrases(df, min_count=4, absorbed_percent=absorbed_percent)
    expected = sorted(expected_phrases(rows, 4, absorbed_percent))
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected
    ranked = phrases.leading_phrases(found, 5).collect()
    for lang in ("en", "de", "und"):
        best = sorted((row for row in expected if row[0] == lang), key=lambda row: (-row[-1], -row[2], row[1].encode()))[:5]
        assert [row["phrase"] for row in sorted(ranked, key=lambda row: row["rank"]) if row["lang"] == lang] == [row[1] for row in best]
    assert phrases.mine_phrases(df.limit(0)).isEmpty()


def test_a_frequent_word_is_spelled_once(spark, monkeypatch):
    """However many stretches of text hold it."""
    spelled, words_of = [], phrases._words_of

    def listed(occurrences):
        spelled.extend(row["word"] for row in occurrences.select(F.explode("words").alias("word")).dropna().collect())
        return words_of(occurrences)

    monkeypatch.setattr(phrases, "_words_of", listed)
    df = spark.range(0, 40, 1, 8).select(F.lit("en").alias("lang"), F.concat(F.lit("red fox "), "id").alias("text"))
    assert [row["phrase"] for row in phrases.mine_phrases(df, min_count=40).collect()] == ["red fox"]
    assert sorted(map(bytes, spelled)) == [b"fox", b"red"]


def test_scores_are_exact_beyond_64_bits(spark):
    one = spark.createDataFrame([(10**15, [10**15], [10**15], 10**17)], "n long, firsts array<long>, lasts array<long>, total long")
    assert one.select(phrases._weakest_cut(2)["score"]).first()[0] == 1000 * 10**17 // 10**15


def similar_groups(texts, percent=85, n=4):
    """Smallest linked ids, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b])):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_texts_match_all_pairs(spark, monkeypatch):
    """Families of edited copies, some of which share edits, and odd texts."""
    monkeypatch.setattr(families, "TILE_SHINGLES", 1_000)
    monkeypatch.setattr(families, "MEMBERS_PER_COPY", 5)
    monkeypatch.setattr(similar_texts, "TASK_SHINGLES", 3_000)
    rng = random.Random(11)
    words = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    texts = [" ".join(words(rng.randrange(1, 120))) for _ in range(30)]
    for size in (30, 90, 400):
        base = words(size)
        for _ in range(40):
            copy = list(base)
            for at in rng.sample(range(3, size, 5), rng.randrange(0, max(3, size // 30))):
                copy[at:at + 1] = rng.choice([[f"edit{at}"], [f"w{rng.randrange(900)}"], [], ["two", "words"]])
            texts.append(" ".join(copy))
    texts += [texts[40]] * 12 + ["one two", "ONE  two", "x", "", None, "drip drop " * 90]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([*rows, (None, texts[3]), rows[50]], "doc_id long, text string").repartition(5)
    found = [(row["doc_id"], (row["n_shingles"], row["component_id"])) for row in similar_texts.similar_texts(df).collect()]
    expected = similar_groups(dict(rows))
    assert len(found) == len(rows) + 2 and 40 < len({group for _, group in expected.values()}) < 110
    assert {i: row for i, row in found if i is not None} == expected
    assert next(row for i, row in found if i is None)[1] is None
    assert similar_texts.similar_texts(df.limit(0)).isEmpty()


def test_parity_never_rules_out_a_link():
    rng = random.Random(2)
    pool = [rng.randrange(2**64) for _ in range(400)]
    sets = [sorted(rng.sample(pool, rng.randrange(250, 400))) for _ in range(60)]
    tile = pd.DataFrame({"shingles": [b"".join(one.to_bytes(8, "little") for one in each) for each in sets]})
    for percent in (60, 75, 85):
        possible = similar_texts.by_parity(tile, percent)
        for a in range(59):
            left = pd.RangeIndex(a + 1, 60).to_numpy()
            linked = [b for b in left if 100 * len({*sets[a]} & {*sets[b]}) >= percent * len({*sets[a]} | {*sets[b]})]
            assert {*linked} <= {*possible(a, left).tolist()}
