"""Every column of the corpus reports, and the pipeline, on tables that the tests make up."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from newsgauge.llm import queries
from newsgauge.llm.tokens import vocabulary_file

INSULT = "snarfwit blorfhead"
TOXIC, COPIES, TESTED = range(0, 60), range(300, 306), range(310, 314)
SYLLABLES = ["ba", "ko", "ri", "tu", "ne", "sha", "lo", "mi", "ve", "da", "pu", "zo"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented prose with planted insults, near copies, test passages, shared lines and credentials."""
    rng = random.Random(17)
    texts = {i: "\n".join(prose(rng, rng.randrange(12, 40)) for _ in range(3)) for i in range(320)}
    for i in TOXIC:
        texts[i] += f"\nyou {INSULT} {prose(rng, 3)} {INSULT}"
    copied = texts[COPIES[0]].replace("\n", " ")  # one line, so that no copy loses a line to another
    for i in COPIES:
        texts[i] = f"{copied} end{i}"
    benchmark = {f"item-{i}": prose(rng, 30) for i in range(3)} | {"short": "Kori tune shalo", "empty": None}
    for i in TESTED:
        texts[i] = f"{prose(rng, 20)} {benchmark['item-1'].upper()}, {prose(rng, 20)}"
    shared = prose(rng, 40)
    texts |= {400: f"{prose(rng, 30)}\n{shared}", 401: f"  {shared.upper()}\n{prose(rng, 30)}", 402: "", 403: None,
              404: prose(rng, 3000), 405: "Kori tune, shalo! é " + prose(rng, 30),
              406: "Password: 'hunter22' and API_key=abc, AKIA" + "Q7" * 9 + " " + "0a1b2c3d" * 4 + " " + prose(rng, 20)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    save([(i, text, "en", "made up", len(text or "")) for i, text in texts.items()],
         "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(i, int(i % 2), int(i in TOXIC)) for i in range(300)], "doc_id long, quality int, toxic int", "labels")
    save([*benchmark.items()], "item_id string, text string", "benchmark")
    return folder, texts, benchmark


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def lower(text):
    return re.sub("[A-Z]+", lambda letters: letters[0].lower(), text or "")


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_line_and_passage_reports(spark, tables):
    folder, texts, _ = tables
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    owner, seen = {}, set()
    lines, passages = by_id(queries.line_dedup(spark, folder)), by_id(queries.passage_dedup(spark, folder))
    assert set(lines) == set(passages) == set(texts)
    for i, text in sorted(texts.items()):
        parts = (text or "").split("\n")
        kept = [line for line in parts if len(key(line)) < 10 or owner.setdefault(key(line), i) == i]
        assert lines[i][1:4] == (len(parts), len(parts) - len(kept), digest("\n".join(kept)))
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert passages[i][1:5] == (len(data), gone.sum(), spans, digest(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert lines[401].n_dropped == 1 and passages[COPIES[1]].n_removed > 0


def test_near_duplicate_report(spark, tables):
    folder, texts, _ = tables
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if one == old else one for i, one in group.items()}
    found = by_id(queries.near_duplicate_groups(spark, folder))
    assert {i: row[1:4] for i, row in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert {group[i] for i in COPIES} == {COPIES[0]}


def test_secret_report(spark, tables):
    """The credentials are made up for this test."""
    folder, texts, _ = tables
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    found = by_id(queries.secret_findings(spark, folder))
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, part, least) in enumerate(kinds)
                 for m in pattern.finditer(text or "") if len(m[part]) >= least]
        counts = tuple(sum(order == kind for _, order, _ in spans) for kind in range(3))
        base = [span for *_, span in sorted(spans)]
        assert found[i][1:5] == (*counts, digest(",".join(base)))
        assert set(base) <= set(found[i].spans.split(","))
    assert found[406][1:4] == (1, 1, 1)


def test_benchmark_report(spark, tables):
    folder, texts, benchmark = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in benchmark.items():
        inside = words(text)
        for at in range(max(len(inside) - 12, 1) if inside else 0):
            windows[tuple(inside[at:at + 13])].add(item)
    found = by_id(queries.benchmark_contamination(spark, folder))
    assert set(found) == set(texts)
    for i, text in texts.items():
        inside, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(inside) - size + 1):
                if tuple(inside[at:at + size]) in windows:
                    hit |= {*range(at, at + size)}
                    items |= windows[tuple(inside[at:at + size])]
        assert found[i][1:6] == (len(inside), len(hit), len(items), digest(",".join(sorted(items))),
                                 bool(hit) and 20 * len(hit) >= len(inside))
    assert all(found[i].contaminated for i in TESTED) and found[405].n_items == 1


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def assert_packed(pieces, ids):
    """The pieces hold all ids of the documents and lie in their sequences without gaps."""
    by_document, sequences = defaultdict(list), defaultdict(list)
    for row in pieces:
        by_document[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, rows in by_document.items():
        at = 0
        for piece, row in enumerate(sorted(rows, key=lambda row: row.piece)):
            assert (row.piece, row.start) == (piece, at)
            if ids:
                assert row.ids_crc32 == checksum(ids[i][at:at + row.length])
            at += row.length
        assert len(rows) == -(-at // 1024) and (not ids or at == len(ids[i]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    return set(by_document)


def test_token_reports(spark, tables):
    folder, texts, _ = tables
    tokenizer = Tokenizer.from_str(vocabulary_file())
    ids = {i: [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2] for i in sorted(texts)}
    found, start = by_id(queries.token_files(spark, folder)), 0
    assert set(found) == set(ids)
    for i, one in ids.items():
        assert found[i][1:4] == (start, len(one), checksum(one))
        start += len(one)
    pieces = queries.packed_sequences(spark, folder).collect()
    assert assert_packed(pieces, ids) == set(ids)
    rooms = []
    for length in sorted((row.length for row in pieces), reverse=True):  # plain first-fit decreasing
        place = next((at for at, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[place:place + 1] = [(rooms[place] if place < len(rooms) else 1024) - length]
    assert len({row.sequence_id for row in pieces}) <= len(rooms)


@pytest.mark.parametrize("report, folds, held_out", [("toxicity_scores", 5, 0), ("quality_scores", 3, 1)])
def test_score_reports(spark, tables, report, folds, held_out):
    folder, texts, _ = tables
    found = by_id(getattr(queries, report)(spark, folder))
    assert set(found) == set(texts)
    for i, row in found.items():
        assert row.held_out == (crc32(str(i).encode()) % folds == held_out)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    if report == "toxicity_scores":
        assert {i for i, row in found.items() if row.predicted} == set(TOXIC)


def test_pipeline_drops_what_is_planted_and_nothing_else(spark, tables):
    folder, texts, _ = tables
    kept = assert_packed(corpus_pipeline.run(spark, folder).collect(), None)
    assert kept == set(texts) - set(TOXIC) - set(COPIES[1:]) - set(TESTED) - {405}
