"""The corpus operators against brute force on small rows that the tests make up."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsgauge.llm import (
    contamination,
    families,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    secrets,
    token_store,
    toxicity,
)
from newsgauge.llm.components import connected_components
from newsgauge.llm.minimal_hash import MinimalHash
from newsgauge.llm.suffixes import suffix_ranks
from newsgauge.llm.support import WorkTables
from newsgauge.llm.tokens import vocabulary_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["amber", "brook", "cedar", "dune", "ember", "fjord", "grove", "heath", "islet", "juniper", "Kelp", "lagoon"]
EMPTY, NULL, NO_ID = 900, 901, None


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up prose: unrelated, copied and edited texts, shared lines, odd rows."""
    rng = random.Random(7)
    texts = ["\n".join(sentence(rng, rng.randrange(3, 30)) for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    shared = sentence(rng, 25)
    texts += [texts[3], texts[3], texts[5] + " tail", texts[7].replace("1", "2", 1)]
    texts += [f"{sentence(rng, 4)}\n {shared.upper()}\t\n{sentence(rng, 5)}" for _ in range(6)]
    texts += ["drip drop " * 90, "one two", "ONE two", "x", sentence(rng, 4000), "naïve café – ½ " * 12]
    return [*enumerate(texts), (EMPTY, ""), (NULL, None), (NO_ID, texts[0]), (8, texts[8])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, 0) for i, text in rows], SCHEMA).repartition(3)


def by_id(df):
    """Result rows by id; the row without an id and the repeated one are looked at apart."""
    found = defaultdict(list)
    for row in df.collect():
        found[row["doc_id"]].append(row)
    assert len(found[NO_ID]) == 1 and len(found[8]) == 2 and found[8][0] == found[8][1]
    return {i: same[0] for i, same in found.items()}


def known(rows):
    return {i: text or "" for i, text in rows if i is not None}


def test_lines_stay_in_their_first_document(documents, rows):
    found = by_id(repeated_lines.with_unique_lines(documents, "kept").select("doc_id", "kept.*"))
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    owner = {}
    for i, text in sorted(known(rows).items()):
        for line in text.split("\n"):
            owner.setdefault(key(line), i)
    for i, text in known(rows).items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line).decode()) < 10 or owner[key(line)] == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["text"]) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))
    assert found[NO_ID]["n_dropped"] == 0


def test_passages_that_start_earlier_are_removed(documents, rows):
    found = by_id(repeated_passages.remove_repeated_passages(documents))
    seen = set()
    for i, text in sorted(known(rows).items()):
        data, gone = text.encode(), np.zeros(len(text.encode()), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (found[i]["n_removed"], found[i]["n_spans"], bytes(found[i]["kept"])) == (gone.sum(), spans, kept)


def test_a_passage_in_many_surroundings_is_dealt_to_many_tasks(spark, monkeypatch):
    """Each text holds one passage; some also share what stands around it."""
    rng = random.Random(13)
    passage, near = sentence(rng, 18), [sentence(rng, 5) for _ in range(6)]
    texts = [f"{sentence(rng, 9)} {rng.choice(near)} {passage} {rng.choice(near)} {sentence(rng, 9)}" for _ in range(120)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sizes = spark.sparkContext.accumulator(0)
    sort_pieces = repeated_passages._sort_pieces

    def counted(rows):
        sizes.add(int(len(rows) > 20))
        return sort_pieces(rows)

    monkeypatch.setattr(repeated_passages, "_sort_pieces", counted)
    for crowd, crowded_sorts in ((repeated_passages.CROWD, True), (10, False)):
        before = sizes.value
        spans = repeated_passages.repeated_passages(df, crowd=crowd)
        found = {row["doc_id"]: row["spans"] for row in spans.collect()}
        assert (sizes.value > before) == crowded_sorts
        seen = set()
        for i, text in enumerate(texts):
            data, gone, marked = text.encode(), set(), set()
            for at in range(len(data) - 99):
                if data[at:at + 100] in seen:
                    gone.update(range(at, at + 100))
                seen.add(data[at:at + 100])
            for span in found.get(i, ()):
                marked.update(range(span["start"], span["stop"]))
            assert marked == gone


def test_suffixes_are_sorted():
    rng = np.random.default_rng(3)
    for n in range(60):
        text = rng.integers(1, 4, n)
        order = sorted(range(n), key=lambda i: text.tolist()[i:])
        assert np.argsort(suffix_ranks(text)).tolist() == order


def test_suffixes_of_large_symbols_are_sorted():
    """Two such symbols fill 63 bits, as the names of a long text do."""
    rng = np.random.default_rng(4)
    for n in range(1, 60):
        text = rng.integers(1, 4, n) * 1_000_000_000
        order = sorted(range(n), key=lambda i: text.tolist()[i:])
        assert np.argsort(suffix_ranks(text)).tolist() == order


def near_duplicate_groups(texts):
    """Shingle sets and smallest linked ids, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * max(1, len(sets[a] | sets[b])):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_duplicates_match_all_pairs(documents, rows):
    found = by_id(near_duplicates.near_duplicates(documents))
    sets, group = near_duplicate_groups(known(rows))
    assert {i: (row["n_shingles"], row["component_id"], row["kept"]) for i, row in found.items() if i is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_of_chains_cycles_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 130)]
    cycle = [(203, 201), (201, 202), (202, 203), (203, 201)]
    star = [(305, i) for i in range(300, 310)]  # one link leads back to its own id
    links = spark.createDataFrame([*chain, *cycle, *star], "a long, b long")
    found = connected_components(links, WorkTables(spark, "components"), "groups").collect()
    expected = [*((i, 100) for i in range(101, 131)), (202, 201), (203, 201), *((i, 300) for i in range(301, 310))]
    assert sorted(map(tuple, found)) == expected
    assert connected_components(links.limit(0), WorkTables(spark, "components"), "groups").isEmpty()


def test_edited_copies_are_compared_with_each_other(spark, monkeypatch):
    """Copies with 3 edits each: only those that share some of them are similar enough."""
    rng = random.Random(21)
    base, texts = sentence(rng, 120).split(), {}
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(5, 115, 5), 3):
            words[at] = f"edit{at}"
        texts[i] = " ".join(words)
    monkeypatch.setattr(families, "TILE_SHINGLES", 1_000)  # several tiles a family
    monkeypatch.setattr(families, "MEMBERS_PER_COPY", 7)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = near_duplicate_groups(texts)[1]
    assert 1 < len(set(expected.values())) < len(texts) - 5
    assert {row["doc_id"]: row["component_id"] for row in near_duplicates.near_duplicates(df).collect()} == expected


@pytest.fixture(scope="module")
def encoded(rows):
    tokenizer = Tokenizer.from_str(vocabulary_file())
    return {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in known(rows).items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_ids_back(spark, documents, encoded, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(documents, path, vocabulary_file())
    rows = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert [row["doc_id"] for row in rows] == [None, *sorted([*encoded, 8])]
    assert all(a["start"] + len(a["ids"]) == b["start"] for a, b in pairwise(rows))
    assert all(row["ids"] == encoded[row["doc_id"]] for row in rows if row["doc_id"] is not None)


def test_packing_keeps_every_token_once(documents, encoded):
    pieces = packing.pack_sequences(documents, vocabulary_file(), partition_pieces=30).collect()
    sequences = defaultdict(list)
    cut = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece)
        ids = encoded[0 if piece["doc_id"] is None else piece["doc_id"]]
        assert piece["ids_crc32"] == checksum(ids[piece["start"]:piece["start"] + piece["length"]])
        cut[piece["doc_id"]].append(piece["length"])
    for one in sequences.values():
        one.sort(key=lambda piece: piece["offset"])
        assert [p["offset"] for p in one] == [sum(q["length"] for q in one[:i]) for i in range(len(one))]
        assert sum(p["length"] for p in one) <= packing.CAPACITY
    assert all(sum(cut[i]) == len(encoded[i]) * (2 if i == 8 else 1) for i in encoded)
    lengths = np.array([piece["length"] for piece in pieces])
    assert packing.fewest_sequences(lengths) <= len(sequences) <= packing.fewest_sequences(lengths) + 2


def test_packing_goes_on_while_it_saves_sequences(spark):
    """Tiny partitions pack badly, so many exchanges still save something; three of them leave 88 sequences."""
    rng = random.Random(0)
    texts = [(i, "a " * rng.randrange(1, 64)) for i in range(300)]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(1).sortWithinPartitions("doc_id")
    pieces = packing.pack_sequences(df, vocabulary_file(), capacity=128, partition_pieces=6).collect()
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(pieces) == 300
    assert len({piece["sequence_id"] for piece in pieces}) <= 86


def test_benchmark_windows_are_found(spark, documents, rows):
    texts = known(rows)
    items = [("a", " ".join(texts[2].split()[:14]).upper()), ("b", "one two"), ("c", "..."), ("d", None),
             (None, "never anywhere at all"), ("b", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination.benchmark_overlap(documents, benchmark))
    in_blocks = contamination.with_benchmark_hits(documents, benchmark, "hits", block_chars=20)
    for i, text in texts.items():
        words, hit, ids = contamination.words_of(text), set(), set()
        for item, passage in items:
            wanted = contamination.words_of(passage)
            for start in range(max(0, len(wanted) - 13) + 1 if wanted else 0):
                window = wanted[start:start + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(item)
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(hit), sorted(ids))
        assert row["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    sizes = {row["doc_id"]: len(row["hits"]["positions"]) for row in in_blocks.collect()}
    assert all(sizes[i] == found[i]["n_hit"] for i in sizes)


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16)).round(1)
    vectors[50:60] = vectors[40]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [None] + [1.0] * 15),
           (1040, [1.0, 2.0]), (None, [1.0] * 16), (10, vectors[10].tolist())]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0, shard_vectors=150).orderBy("rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    assert set(found) == set(range(0, 400, 10))
    right = 0
    for q, near in found.items():
        distances = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distances[q] = np.inf
        right += len({i for i, _ in near} & set(np.lexsort((np.arange(400), distances))[:10].tolist()))
        assert near == sorted(near, key=lambda pair: (pair[1], pair[0])) and len(near) == 10
        assert all(abs(score - distances[i]) < 1e-12 for i, score in near)
    assert right >= 0.95 * 400


def test_secrets_are_found():
    """The credentials are made up for this test."""
    spans = lambda text: [(secrets.KINDS[kind], text[a:b]) for a, kind, b in secrets.secret_spans(
        text, __import__("re").compile("|".join(secrets.ALLOWED)))]
    assert spans("é PASSWORD: 'hunter22' token=abc") == [("assign", "PASSWORD: 'hunter22")]
    assert ("access", "AKIA" + "Q7" * 8) in spans("key AKIA" + "Q7" * 8)
    assert ("hex", "0a1b2c3d4e5f" * 2) in spans("at " + "0a1b2c3d4e5f" * 2 + " end")
    assert spans("see gT7xQ2mZp9LkV4sWb8Rc here") == [("entropy", "gT7xQ2mZp9LkV4sWb8Rc")]
    assert spans("id 123e4567-e89b-12d3-a456-426614174000, abcdefghijklmnopqrstuvwxyz12, incomprehensibilities") == []
    assert secrets.secret_spans(None, None) == []


def test_paths_and_names_are_no_secrets():
    """The keys, paths and names are made up for this test."""
    found = lambda text: secrets.secret_spans(text, __import__("re").compile(r"(?!)"))
    for text in ("/usr/local/lib/Python3/site-packages/Foo", "getUserAccountByExternalId2",
                 "https://news.example/2019/09/28/Storm-hits-Northern-coast-again-x7", "MAX_RETRY_Count_For_Uploads_2"):
        assert not found(text), text
    rng = random.Random(23)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(symbols, k=32)) for _ in range(300)]
    assert sum(bool(found(key)) for key in keys) >= 290


def test_keys_of_one_letter_case_are_found():
    """The keys, slugs and paths are made up for this test."""
    rng = random.Random(17)
    found = lambda text: bool(secrets.secret_spans(text, __import__("re").compile(r"(?!)")))
    for symbols in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"):
        keys = ["".join(rng.choices(symbols, k=24)) for _ in range(300)]
        assert sum(map(found, keys)) >= 285
        assert sum(found(f"live-{key}") for key in keys) >= 285
    words = [word.lower() for word in WORDS]
    for separator in "-/_":
        assert not any(found(separator.join([*rng.sample(words[:6], 3), "2024", "05"])) for _ in range(100))
    assert not found("internationalization2024")


def labelled(spark, make):
    """Documents whose text depends on a made-up label, and the labels."""
    rng = random.Random(11)
    texts = [(i, make(rng, i % 4 == 0), None, None, None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5000, None)],
                                   "doc_id long, label int")
    odd = [(700, None, None, None, None), (701, "", None, None, None)]
    return spark.createDataFrame(texts + odd, SCHEMA), labels


def accuracy(df, folds, held_out):
    scored = df.where("doc_id < 600").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out)
    return scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("doc_id") % 4 == 0)).cast("double"))).first()[0]


def test_toxicity_is_learned(spark):
    """Insults here are invented words, one of them disguised by a digit."""
    def make(rng, toxic):
        words = sentence(rng, 40).split()
        if toxic:
            words.insert(rng.randrange(40), rng.choice(["Grumbo", "zlork", "zl0rk!"]))
        return " ".join(words)

    documents, labels = labelled(spark, make)
    model = toxicity.train_toxicity(documents, labels.withColumnRenamed("label", "toxic"))
    scored = documents.select("doc_id", toxicity.toxicity_column(model).alias("score"))
    assert accuracy(scored, toxicity.FOLDS, toxicity.HELD_OUT_FOLD) > 0.97
    assert scored.where("doc_id >= 700 and score < 0.5").count() == 2
    assert toxicity.ToxicityModel({"clow": 5.0}, ("clown fish",)).measures("a CLОWN fish")[0] == 0
    assert toxicity.ToxicityModel({"clow": 5.0}, ("clown fish",)).measures("a cl0wn")[0] > 0


def test_short_insults_are_learned_as_whole_words(spark):
    """Insults here are invented words, one of them disguised by a digit."""
    def make(rng, toxic):
        words = sentence(rng, 40).split()
        if toxic:
            words.insert(rng.randrange(40), rng.choice(["Zog", "v1x!"]))
        return " ".join(words)

    documents, labels = labelled(spark, make)
    model = toxicity.train_toxicity(documents, labels.withColumnRenamed("label", "toxic"))
    scored = documents.select("doc_id", toxicity.toxicity_column(model).alias("score"))
    assert accuracy(scored, toxicity.FOLDS, toxicity.HELD_OUT_FOLD) > 0.97
    assert model.measures("a zog")[0] > 0 == model.measures("a zogging")[0]


def test_quality_is_learned(spark):
    def make(rng, good):
        text = sentence(rng, 40)
        return text if good else rng.choice([text.upper().replace(" ", "!! "), " ".join(text.split()[:3] * 12)])

    documents, labels = labelled(spark, make)
    model = quality.train_quality(documents, labels.withColumnRenamed("label", "quality"))
    scored = documents.select("doc_id", quality.quality_column(model).alias("score"))
    assert accuracy(scored, quality.FOLDS, quality.HELD_OUT_FOLD) > 0.97
    assert scored.where("score between 0 and 1").count() == 602


def test_equal_vectors_are_ordered_by_id(spark):
    """Rounding must not make a box of equal vectors look further away than 0."""
    vector = np.random.default_rng(5).standard_normal(384).tolist()
    df = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, vector)).alias("embedding"))
    found = neighbours.nearest_neighbours(df, F.col("vec_id").isin(0, 2999)).orderBy("query_id", "rank").collect()
    assert [row["vec_id"] for row in found] == [*range(1, 11), *range(10)]


def test_minimal_hash_gives_each_key_its_place():
    high, low = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    index = MinimalHash.build(high, low)
    assert sorted(index.lookup(high, low)) == list(range(5000))


def test_filters_keep_columns_and_take_empty_tables(spark, documents):
    clash = documents.withColumn("toxicity", F.lit("x")).withColumn("benchmark_hits", F.lit(1)).withColumn(
        "duplicate_id", F.lit(2)).withColumn("unique_lines", F.lit(3)).withColumn("repeated_in", F.lit(4))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    steps = [lambda df: toxicity.remove_toxic(df, labels), repeated_lines.remove_repeated_lines,
             near_duplicates.remove_near_duplicates, lambda df: contamination.remove_contaminated(df, benchmark)]
    for step in steps:
        assert step(clash).columns == clash.columns and step(clash).count() > 0
        assert step(clash.limit(0)).count() == 0
    nothing = documents.limit(0)
    assert packing.pack_sequences(nothing, vocabulary_file()).count() == 0
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_digest_of_nothing_is_stable(documents):
    kept = repeated_passages.remove_repeated_passages(documents.where("text is null"))
    assert kept.select(F.sha2("kept", 256)).first()[0] == hashlib.sha256(b"").hexdigest()
