"""Corpus jobs over documents, against brute force, the tokenizers' own libraries, or held-out accuracy."""

import itertools
import os
import string
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldtrail.llm import boosted_trees, jobs, language_id, mixing, pieces, quality, shingle_join, token_counts
from fieldtrail.llm.texts import slices, text_bytes
from tests.conftest import data_dir

MODEL = Path(os.environ.get("TOKENIZER_DIR", "."), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, lang string, size long, key string, copies int"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts: null, empty, blank, very long, repeated, with markers and rare characters; and clashing columns."""
    rng = random.Random(3)
    words = ["tree", "river", "Stone,", "it's", "naïve", "ΣΊΣΥΦΟΣ", "漢字", "é", "<|endoftext|>", "x y", "▁", "☃", "12", "a\x1fb", "İ"]
    texts = [None, "", " \n\t ", "one", "one", "two words", "word " * 60_000, "a" * 20_000, *(" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(60))]
    rows = [(i, t, [None, "", "b", "c"][i % 4], None, 5, "k", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), dict((r[0], r[1]) for r in rows)


def test_token_counts_match_the_library(odd):
    from tokenizers import Tokenizer

    documents, texts = odd
    definition = MODEL.with_name("word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    rows = token_counts.count_tokens(documents, definition, table_texts=3, cache_size=40).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))
        assert r.over_limit == (r.n_tokens > 2048)
    assert token_counts.count_tokens(documents.limit(0), definition).count() == 0


def test_pieces_match_the_library_and_decode(odd):
    from sentencepiece import SentencePieceProcessor

    documents, texts = odd
    library = SentencePieceProcessor(model_file=str(MODEL))
    for r in pieces.encode_documents(documents, MODEL.read_bytes()).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.n_tokens == len(r.ids)
        assert r.restored == ("▁" not in text)


def test_unigram_models_get_the_best_segmentation():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(MODEL.read_bytes())
    proto.trainer_spec.model_type = 1
    for rank, piece in enumerate(proto.pieces):
        if piece.type == 1:
            piece.score = -float(np.log(rank + 10))
    library, encoder = SentencePieceProcessor(model_proto=proto.SerializeToString()), pieces.Encoder(pieces.read_pieces(proto.SerializeToString()))
    scores = encoder.pieces.scores
    for text in ("international organisations", "Hello  world\n again", "reinvigorated naïveté ☃"):
        ids, _ = encoder.encode([text])
        assert scores[ids].sum() == pytest.approx(scores[library.encode(text)].sum(), rel=1e-5)


def test_mix_meets_targets_and_repeats_rows(spark):
    """Sources of made-up sizes, one holding most rows and one too small for its share."""
    rows = [(i, "w " * (1 + i % 7), "big" if i < 2000 else "mid" if i < 2500 else "tiny" if i < 2520 else None) for i in range(3000)] + [(3000, None, "mid"), (3001, "", "void")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("rank", F.lit(1))
    taken = mixing.mix_sources(documents).toPandas()
    assert len(taken) == len(rows) and (taken.taken <= 3 * taken["size"]).all()
    taken["source"] = taken.doc_id.map({r[0]: r[2] for r in rows})
    total = taken["size"].sum()
    groups = taken.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert groups.target.sum() == pytest.approx(total)
    assert groups.target["tiny"] == 3 * groups["size"]["tiny"] and groups.target["void"] == 0
    assert (abs(groups.taken - groups.target) <= 4 + 0.01 * groups.target).all()
    again = mixing.mix_sources(documents.repartition(5)).toPandas().sort_values("doc_id").taken
    assert again.tolist() == taken.sort_values("doc_id").taken.tolist()
    assert mixing.repeat_by_mix(documents).count() == taken.copies.sum()
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_mix_fills_small_sources_of_very_different_documents(spark):
    """Made-up sources of 10 to 50 documents, from a few words to thousands."""
    rng = random.Random(5)
    rows = [(f"s{s}", "w " * int(10 ** rng.uniform(0.5, 3.5))) for s in range(40) for _ in range(10 + s)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    taken = mixing.mix_sources(documents).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    groups = taken.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    off = abs(groups.taken / groups.target - 1)
    assert off.max() < 0.1 and off.median() < 0.01


def test_repeated_rows_need_no_key(spark):
    """Made-up documents, of which a third have no key and a third share one."""
    rows = [([None, 7, i][i % 3], f"text{i} " * (1 + i % 9), "ab"[i % 2]) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    repeated = mixing.repeat_by_mix(documents, weights=(1,)).collect()
    words = sum(len(r[1].split()) for r in rows)
    assert sum(len(r.text.split()) for r in repeated) == pytest.approx(words, rel=0.01)
    assert {tuple(r) for r in repeated} <= set(rows) and {r.doc_id for r in repeated} >= {None, 7}


def test_long_documents_leave_room_for_short_ones():
    def chosen(sizes, drawn, rest, short):
        return mixing.choose_long(np.array(sizes), np.array(drawn, bool), rest, short).tolist()

    assert chosen([60, 60, 30], [1, 1, 1], 100, 500) == [True, False, True]
    assert chosen([60, 60], [0, 0], 100, 500) == [False, False]
    assert chosen([60, 60], [0, 0], 100, 50) == [True, False]
    assert chosen([70, 50, 50], [1, 0, 0], 100, 0) == [False, True, True]
    assert chosen([150], [0], 100, 0) == [True] and chosen([], [], 100, 0) == []


def sets_of(texts):
    out = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        out[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return out


def test_similar_documents_match_brute_force(spark):
    """Made-up texts and copies of them with some words changed, around the limit of similarity."""
    rng = random.Random(8)
    texts, i = {}, 0
    for length in (1, 3, 4, 5, 6, 8, 9, 12, 20, 40, 70, 130, 300, 700):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for changes in (0, 0, 1, 1, 2, 3, max(1, length // 30), max(1, length // 35), length // 20):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(length)] = f"c{i}"
            texts[i], i = " ".join(words).replace("w1", "W1", i % 2), i + 1
    texts |= {i: None, i + 1: "", i + 2: " \n"}
    sets, group = sets_of(texts), {k: k for k in texts}
    for a, b in itertools.combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("id", F.lit("x"))
    found = shingle_join.link_similar(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in texts}
    assert sorted(r.doc_id for r in shingle_join.keep_first_of_similar(documents).collect()) == sorted({g for g in group.values()})


def test_one_row_stays_of_each_group_whatever_its_key(spark):
    """Made-up texts: a row delivered twice, copies without a key, and two texts under one key."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (3, three), (5, three), (5, four), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in shingle_join.keep_first_of_similar(documents).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (3, three), (5, four), (None, None)], key=str)


def test_boosted_trees_learn_a_rule_and_survive_one_label():
    rows = np.random.default_rng(0).random((2000, 4))
    labels = ((rows[:, 0] > 0.4) ^ (rows[:, 2] > 0.7)).astype(float)
    trees = boosted_trees.fit_trees(rows[:1500], labels[:1500])
    assert ((trees.predict(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert (boosted_trees.fit_trees(rows[:5], np.ones(5)).predict(rows) > 0.8).all()
    assert boosted_trees.fit_trees(np.zeros((0, 4)), np.zeros(0)).predict(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_and_language_on_held_out_documents(spark, odd):
    folder = f"{data_dir()}/sf0.01"
    documents = jobs.table(spark, folder, "documents")
    scored = jobs.document_quality(spark, folder).join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out and quality is not null").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.95
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id)
    network = language_id.fit_languages(documents)
    named = language_id.identify_languages(documents, network).join(documents.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").toPandas()
    assert (named.lang_pred == named.lang).mean() > 0.97
    rows = {r.doc_id: r for r in language_id.identify_languages(odd[0], network).collect()}
    assert len(rows) == len(odd[1]) and [rows[i].lang_pred for i in range(3)] == ["und"] * 3
    assert quality.score_quality(odd[0], quality.fit_quality(documents, documents.selectExpr("doc_id", "1 quality").limit(0))).count() == len(odd[1])


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    w = {k: v.astype(float) for k, v in language_id.fresh_weights(3, state=3).items()}
    steps, labels = rng.integers(97, 110, (6, 5)), rng.integers(0, 3, 5)

    def loss(weights):
        chances = language_id.position_chances(*language_id.both_states(steps, weights), weights)
        return -np.log(chances[labels, :, np.arange(5)]).mean()

    slope = language_id.gradients(steps, labels, w)
    for name in ("out", "f_code_h", "b_gate_h", "f_code", "b_gate"):
        at = np.unravel_index(np.abs(slope[name]).argmax(), slope[name].shape)
        up, down = ({**w, name: w[name].copy()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert (loss(up) - loss(down)) / 2e-2 == pytest.approx(slope[name][at], rel=0.1, abs=1e-4)


def test_a_shared_footer_brings_few_documents_together(spark):
    """Unlike made-up texts under one footer, and a near copy of every hundredth; few pairs may meet, and no copy may be missed."""
    rng = random.Random(12)
    footer = " ".join(f"footer{i}" for i in range(12))
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(110)] for _ in range(4000)]
    texts += [[*t[:60], "changed", *t[61:]] for t in texts[::100]]
    documents = spark.createDataFrame([(i, f"{' '.join(t)} {footer}") for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    sets = shingle_join.sketch_documents(documents, "doc_id", "text", 5, 75)
    met = shingle_join.shared_codes(sets).groupBy("code").count().agg(F.sum(F.expr("count * (count - 1) / 2"))).first()[0]
    assert met < 2 * len(texts)
    linked = {r.doc_id: r.component_id for r in shingle_join.link_similar(documents).where("doc_id != component_id").collect()}
    assert linked == {4000 + i: 100 * i for i in range(40)}


def test_no_link_is_lost_where_all_codes_are_crowded(spark, monkeypatch):
    """Made-up texts with a passage in common, and copies of them around the limit of similarity."""
    monkeypatch.setattr(shingle_join, "CROWD", 1)
    monkeypatch.setattr(shingle_join, "SPARED", 10**6)
    rng = random.Random(5)
    passage, texts = [f"p{i}" for i in range(12)], []
    for length in (3, 5, 9, 40, 90, 200):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)] + passage
        texts += [" ".join([*base[:i], *[f"c{i}"] * (i > 0), *base[i + (i > 0) :], *map(str, range(i))]) for i in range(0, length, max(1, length // 12))]
    sets, group = sets_of(dict(enumerate(texts))), list(range(len(texts)))
    for a, b in itertools.combinations(group, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert len(texts) > len(set(group)) > 6
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.link_similar(documents).collect()} == dict(enumerate(group))
    assert sorted(r.doc_id for r in shingle_join.keep_first_of_similar(documents).collect()) == sorted(set(group))


def test_sampling_follows_the_odds(spark):
    """One made-up source sampled, half of its documents of 10 words and half of 100, a tenth of each preferred."""
    rows = [(i, "w " * (10 if i % 2 else 100), "a", 3.0 if i % 20 < 2 else 1.0) for i in range(12_000)] + [(20_000 + i, "w " * 80, "b", 1.0) for i in range(950)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    taken = mixing.mix_sources(documents, weights=(1, 9), preference="liked").where("doc_id < 20000").toPandas()
    assert taken.taken.sum() == pytest.approx(taken.target[0], rel=0.01) and taken.target[0] < 0.9 * taken["size"].sum()
    chance = taken.copies.groupby([taken["size"], taken.doc_id % 20 < 2]).mean()
    odds = chance / (1 - chance)
    share = taken.target[0] / taken["size"].sum()
    wanted = {key: min(share * factor, 1 - 1e-12) for key, factor in {(10, False): 0.2, (10, True): 0.6, (100, False): 1.0}.items()}
    base = odds[100, False] / (wanted[100, False] / (1 - wanted[100, False]))
    for key in ((10, False), (10, True)):
        assert odds[key] / base == pytest.approx(wanted[key] / (1 - wanted[key]), rel=0.25)


def test_mix_fills_a_source_of_thousands_of_long_documents(spark):
    """Two made-up sources whose targets lie a little above their sizes, so that single documents are long for what is sampled."""
    rng = random.Random(3)
    sizes = [rng.choice([30, 40, 500, 700]) for _ in range(3000)]
    more = sum(sizes) * 103 // 100
    rows = [("a", "w " * n) for n in sizes] + [("b", "w " * (more // 100)) for _ in range(100)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    taken = mixing.mix_sources(documents, weights=(1,)).where("doc_id < 3000").toPandas()
    rest = taken.target[0] - taken["size"].sum()
    assert 0 < rest < 50 * 700 and abs(taken.taken.sum() - taken.target[0]) < 0.02 * rest


def test_short_texts_are_kept_unless_asked(spark):
    """A made-up network without knowledge, for which no language is likelier than not."""
    network = language_id.Network(["x", "y", "z"], {k: v * 0 for k, v in language_id.fresh_weights(3).items()})
    documents = spark.createDataFrame([(1, "short text"), (2, "long text " * 20), (3, "12 !"), (4, None)], "id int, text string")

    def kept(**limit):
        return [r.id for r in language_id.keep_identified(documents, network, **limit).orderBy("id").collect()]

    assert kept() == [1] and kept(sure_letters=0) == [] and kept(sure_letters=1000) == [1, 2]


def test_long_texts_count_whole():
    """Made-up texts longer than the pieces they are read in, between empty and short ones."""
    texts = ["", None, "ab Cd1. é\n" * 60_000, "x\n", "", "9" * 300_000 + " z"]
    statistics = quality.text_statistics(pa.array(texts))
    names = list(quality.STATISTICS)
    for text, row in zip(texts, statistics):
        data = (text or "").encode()
        shares = {"lower": sum(map(data.count, string.ascii_lowercase.encode())), "capital": sum(map(data.count, string.ascii_uppercase.encode())),
                  "digit": sum(map(data.count, string.digits.encode())), "line_feeds": data.count(b"\n"), "beyond_ascii": data.count("é".encode()) * 2}
        assert {k: row[names.index(k)] * max(len(data), 1) for k in shares} == pytest.approx(shares)
    windows = [text.encode()[i : i + 64].lower().ljust(64) for text in ("Ab" * 50, "c") for i in range(0, len(text), 64)]
    data, offsets = text_bytes(pa.array(["Ab" * 50, None, "c"]))
    begins, owner = language_id.window_places(offsets)
    assert [w.tobytes() for w in language_id.cut_windows(data, begins, offsets[1:][owner])] == windows
    assert owner.tolist() == [0, 0, 2]
    assert language_id.has_letter(pa.array(["", None, "1" * 300_000, "1" * 300_000 + "a", "☃", "é"])).tolist() == [False, False, False, True, False, True]


def test_encoding_needs_little_memory_for_many_texts():
    texts = ["to be or not to be, " * 50] * 4000  # made up for the test
    batch = pa.record_batch({"key": pa.array(range(len(texts))), "text": pa.array(texts)})
    encoder = pieces.Encoder(pieces.read_pieces(jobs.tokenizer_file("piece_bpe_32k.model").read_bytes()))
    tracemalloc.start()
    rows = sum(len(encoder.encode(part.column(1).to_pylist())[1]) for part in slices(iter([batch]), "text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 50 << 20
