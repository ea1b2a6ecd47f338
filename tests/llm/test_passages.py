"""Resampling, repeated words and benchmark passages, against brute force on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldtrail.llm import contamination, importance, texts, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, key string, row int, runs string, rank int, n_words string"
ODD = [None, "", " \n\t ", "...", "one", "a\x00b\x1fc", "É é 漢字-漢字", "x" * 700_000, "Word " * 300_000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, rows):
    """Documents with extra columns that clash with working names, in several partitions."""
    return spark.createDataFrame([(i, t, "k", 1, "r", 2, "n") for i, t in rows], SCHEMA).repartition(4)


def test_words_are_read_alike_in_pieces_of_any_length(monkeypatch):
    rng = random.Random(1)
    for _ in range(60):
        some = ["".join(rng.choices("aB é\n\tx1-", k=rng.choice([0, 1, 5, 40]))) for _ in range(rng.randrange(1, 9))]
        data, offsets = texts.text_bytes(pa.array(some, pa.string()))
        monkeypatch.setattr(texts, "PIECE", 1 << 18)
        whole = texts.read_words(data, offsets)
        monkeypatch.setattr(texts, "PIECE", rng.randrange(1, 9))
        pieces = texts.read_words(data, offsets)
        assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))
        assert len(whole[1]) == sum(len(t.encode().split()) for t in some)


def features(text, longest):
    words = WORD.findall(lower(text))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", 7)
    rng = random.Random(longest)
    vocabulary = ["tree", "River", "stone", "né", "x1", "漢字", "sea", "sand", "wind"]
    rows = [(i, " ,\n".join(rng.choices(vocabulary, k=rng.randrange(1, 60)))) for i in range(120)] + [(300 + i, t) for i, t in enumerate(ODD[:7])]
    rows += [(7, rows[7][1]), (None, rows[8][1])]
    target = ["tree Tree river.", None, "stone sea sea né", ""]
    buckets = 50
    common, wanted = (Counter(zlib.crc32(f.encode()) % buckets for t in side for f in features(t, longest)[0]) for side in ([t for _, t in rows], target))
    s_all, t_all = sum(common.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((common[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    expected, able = [], []
    for i, text in rows:
        found, n_words = features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found)
        noise = int(hashlib.sha256(f"5:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        expected.append((i, len(found), weight, score))
        if n_words >= 20:
            able.append((-score, math.inf if i is None else i))
    drawn = sorted(able)[: 30 * len(able) // 100]
    result = importance.resample(frame(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=buckets, percent=30, seed=5).collect()
    assert sorted((tuple(r[:4]) for r in result), key=str) == sorted(expected, key=str)
    assert sorted((r["rank"], -r.score, math.inf if r.doc_id is None else r.doc_id) for r in result if r["rank"]) == [(n + 1, *d) for n, d in enumerate(drawn)]


def test_resampling_empty_tables(spark):
    documents = frame(spark, [(1, "word " * 30)])
    assert importance.resample(documents.limit(0), documents).count() == 0
    assert importance.resample(documents, documents.limit(0), percent=100).first()["rank"] == 1


def plain_runs(words, repeats=4, shortest=6):
    """Every run by comparing all words at all distances."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(shortest, repeats * q) and not any(words[start + p:start + length] == words[start:start + length - p] for p in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted((s, n, q) for s, n, q in found)


def made_up_repeats(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        alphabet = [f"W{k}" for k in range(rng.choice([1, 2, 3, 40, 5000]))]
        passage = rng.choices(alphabet, k=rng.choice([1, 2, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64, 70]))
        times = rng.choice([1, 2, 3.9, 4, 4, 4.1, 5, 9])
        words += (passage * 9)[: int(len(passage) * times)]
    return words[:1500]


def test_runs_match_plain_comparison(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([" ", "\n ", "\t"]).join(made_up_repeats(rng)) + rng.choice(["", " "])) for i in range(250)]
    rows += [(300 + i, t) for i, t in enumerate(ODD[:7])] + [(None, rows[0][1]), (3, rows[3][1])]
    result = word_runs.find_runs(frame(spark, rows))
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in result.collect()}
    assert result.count() == len(rows)
    digests = {(r.doc_id, r.collapsed_sha256): r for r in word_runs.summarise_runs(result).collect()}
    some = 0
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        some += len(runs)
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i, collapsed] == runs
        digest = digests[i, hashlib.sha256(collapsed.encode()).hexdigest()]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest.length, digest.period) == (len(runs), *best)
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert some > 200


def test_runs_in_very_long_texts(spark):
    """One word 300,000 times, one word of 700,000 letters, and a passage of 20,000 words repeated six times."""
    passage = " ".join(f"w{k * k % 19997}x{k}" for k in range(20_000))
    rows = {r.doc_id: r for r in word_runs.find_runs(frame(spark, [(1, ODD[8]), (2, ODD[7]), (3, f"start {' '.join([passage] * 6)} end")])).collect()}
    assert [tuple(x) for x in rows[1].runs] == [(0, 300_000, 1)] and rows[1].collapsed == "Word"
    assert rows[2].runs == [] and rows[2].collapsed == ODD[7]
    assert [tuple(x) for x in rows[3].runs] == [(1, 120_000, 20_000)] and rows[3].collapsed == f"start {passage} end"
    assert word_runs.find_runs(frame(spark, [(1, "a")]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        word_runs.find_runs(frame(spark, [(1, "a")]), repeats=3)


def plain_hits(text, items, span):
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, passage in items:
        theirs = WORD.findall(lower(passage))
        size = min(span, len(theirs))
        windows = {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
        at = [k for k in range(len(words) - size + 1) if tuple(words[k:k + size]) in windows]
        hit |= {k + j for k in at for j in range(size)}
        found |= {str(item)} if at and item is not None else set()
    return len(words), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(contamination, "WORDS_AT_ONCE", 13)
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(12)] + ["É", "漢字"]
    items = [(i % 37, " ".join(rng.choices(vocabulary, k=rng.choice([5, 7, 9, 10, 11, 25, 60])))) for i in range(45)]
    items += [(90, None), (91, ""), (92, "Rare!"), (None, "no id here"), (93, items[0][1])]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randrange(0, 50))
        part = rng.choice(items)[1] or ""
        cut = part.split()[rng.randrange(3):][:rng.choice([4, 9, 10, 11, 30])]
        rows.append((i, " ... ".join([*words, *cut, *words[:5]]).upper()))
    rows += [(300 + i, t) for i, t in enumerate(ODD[:7])] + [(301, "a rare thing"), (None, "so: no ID here?"), (3, rows[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("code", F.lit(1))
    result = contamination.find_contamination(frame(spark, rows), benchmark)
    found = Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in result.collect())
    expected = [(i, *plain_hits(t, items, 10)) for i, t in rows]
    assert found == Counter((i, n, hit, ",".join(ids)) for i, n, hit, ids in expected)
    assert sum(e[2] > 0 for e in expected) > 30 < sum(e[2] == 0 for e in expected)
    monkeypatch.setattr(contamination, "MOST_IDS_SENT", 0)
    monkeypatch.setattr(contamination, "MOST_BITS", 1 << 16)
    shuffled = contamination.find_contamination(frame(spark, rows), benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in shuffled.collect()) == found


def test_contamination_of_long_texts_and_empty_tables(spark):
    passage = " ".join(f"p{k}" for k in range(10))
    documents = frame(spark, [(1, ODD[8] + passage + " " + ODD[8]), (2, ODD[7])])
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.find_contamination(documents, benchmark).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (600_010, 10, ["5"]) and rows[2].n_hit == 0
    assert [r.n_hit for r in contamination.find_contamination(documents, benchmark.limit(0)).collect()] == [0, 0]
    assert contamination.find_contamination(documents.limit(0), benchmark).count() == 0
