"""The corpus operators against plain Python on small tables built here."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txrisk.llm import (components, language, licenses, mixing, near_duplicates, nearest, pieces, quality_rules, ranking,
                        repeats, secret_scan)
from txrisk.llm.jobs import piece_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string"


def made_up(rng, n, words="amber basil cedar delta ember fjord grove heron inlet jetty kelp lilac mango north ocean".split()):
    """Text invented for these tests."""
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = made_up(rng, 300), made_up(rng, 40)
    edited = base.split()
    edited[150] = "changed"
    odd = [None, "", "  \n", "one", "a b c d", "é ñ 漢字 ▁ \U0001f600", "x" * 5000]
    return [*odd, base, base, " ".join(edited), made_up(rng, 60) + " " + passage, passage + "\n" + made_up(rng, 70),
            made_up(rng, 20) + " " + passage + " " + passage, *[made_up(rng, 80) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", None, "r", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_brute_force(docs, empty):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = []
    for doc_id, w in rows:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    assert Counter(found) == Counter(expected)
    assert any(n for _, _, n, _ in found)
    assert repeats.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.classes(docs).collect() if r.doc_id is not None}
    assert {i for i, r in found.items() if r.class_id == 7} == {7, 8, 9}
    assert found[9].n_links == 1
    assert found[0].class_id == found[1].class_id == 0
    assert len({found[i].class_id for i in range(10, 33)}) == 23
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id in (7, 8, 9)").count() == 1
    assert near_duplicates.classes(empty).count() == 0


def test_no_candidates_of_a_crowded_band_stay_apart(spark):
    rng = random.Random(11)
    frame, rows = made_up(rng, 200), []
    for _ in range(100):  # pairs are more alike than the group that shares the frame
        own = made_up(rng, 25)
        rows += [f"{frame} {own} {made_up(rng, 12)}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    idf = near_duplicates.word_weights(docs)
    found, weight, first = near_duplicates.weighted_shingles(pa.array(rows), idf)
    drawn = near_duplicates.sample(found, weight, first).reshape(len(rows), -1, near_duplicates.ROWS)
    cut = [slice(a, b) for a, b in zip(first[:-1], first[1:])]
    likeness = {(i, j): near_duplicates.weighted_jaccard(found[cut[i]], weight[cut[i]], found[cut[j]], weight[cut[j]])
                for i in range(len(rows)) for j in range(i) if (drawn[i] == drawn[j]).all(axis=1).any()}
    limit = float(np.mean([likeness[i + 1, i] for i in range(0, len(rows), 2) if (i + 1, i) in likeness])) - 0.01
    class_of = {r.doc_id: r.class_id for r in near_duplicates.classes(docs, limit).collect()}
    alike = [pair for pair, x in likeness.items() if x > limit + 1e-5]
    assert len(alike) > 50 and len(set(class_of.values())) > 50
    assert all(class_of[i] == class_of[j] for i, j in alike)


def test_weighted_samples_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(0)
    ids, weight = rng.integers(0, 2**63, 600, dtype=np.uint64), rng.uniform(1, 9, 600)
    agree, truth = [], []
    for shift in range(0, 60, 3):
        a, b = np.sort(ids[shift:shift + 400]), np.sort(ids[shift + 50:shift + 450])
        weights = dict(zip(ids.tolist(), weight))
        wa, wb = (np.array([weights[x] for x in s.tolist()]) for s in (a, b))
        first = np.array([0, 400])
        agree.append(np.mean(near_duplicates.sample(a, wa, first) == near_duplicates.sample(b, wb, first)))
        truth.append(near_duplicates.weighted_jaccard(a, wa, b, wb))
    assert abs(np.mean(agree) - np.mean(truth)) < 0.05


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51), (52, 51)], "a long, b long")
    found = dict(components.components(edges).collect())
    assert found == {**{i: 0 for i in range(31)}, 50: 50, 51: 50, 52: 50}


def test_pieces_round_trip_and_best_path(spark, docs, empty):
    model = piece_model()
    coded = pieces.encode(docs, model)
    assert coded.filter(~pieces.decode(F.col("ids"), model).eqNullSafe(F.col("text"))).count() == 0
    assert pieces.encode(empty, model).count() == 0
    score = {t: s for t, s in zip(model.texts, model.scores) if t}
    for row in spark.createDataFrame([(1, "heron"), (2, "inlets")], "doc_id long, text string").transform(
            lambda d: pieces.encode(d, model)).collect():
        text, best = " " + row.text, [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + score[text[s:end]] for s in range(end) if text[s:end] in score))
        assert sum(model.scores[i] for i in row.ids) == pytest.approx(best[-1])


def test_pieces_of_space_runs_and_long_units(spark):
    model = piece_model()
    score = {t: s for t, s in zip(model.texts, model.scores) if t}
    rows = [(1, "if x:\n" + " " * 12 + "y  =  1 "), (2, "https://example.org/" + "international/development" * 6), (3, " " * 50)]
    for row in pieces.encode(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        text, best = " " + row.text, [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + score.get(text[s:end], pieces.BYTE_COST if s == end - 1 else -np.inf)
                            for s in range(max(0, end - 40), end)))
        assert sum(pieces.BYTE_COST if i in model.byte_ids else model.scores[i] for i in row.ids) == pytest.approx(best[-1])
        assert b"".join(model.data[i] for i in row.ids).decode() == text


def test_pieces_of_many_units_at_once_are_those_of_each_alone():
    model = pieces.lattice(piece_model())
    rng = random.Random(3)
    letters = "abcdeinorst  .,-é漢\U0001f600\0\n"
    units = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 3, 9, 20, 40, 90]))) for _ in range(600)]
    ids, sizes = pieces.best_paths(pa.array([u.encode() for u in units]), model)
    ends = np.cumsum(sizes)
    for unit, end, size in zip(units, ends, sizes):
        assert ids[end - size:end].tolist() == pieces.best_path(unit, model)


def test_secrets():
    # credentials made up for this test
    token = "Ab3" * 10
    github = f"ghp_{token}{secret_scan.checksum(token)}"
    text = f"é PassWord: 'hunter2hunter2' token=short AKIA{'Q7' * 8} {'0a' * 16} {github} ghp_{'x' * 36}"
    found = secret_scan.find(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "PassWord: 'hunter2hunter2"), ("access", "AKIA" + "Q7" * 8), ("hex", "0a" * 16), ("github", github)]
    assert secret_scan.find(None) == secret_scan.find("") == []
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["token", "secret", "=", ":", " ", "api_key", '"', "abcdef12", "K", "ſ", "AKIA", "7" * 12])
                       for _ in range(30))
        spans = [(m.start(), m.end()) for m in secret_scan.ASSIGN.finditer(text) if len(m[1]) >= 8]
        assert [(a, b) for k, a, b in secret_scan.find(text) if k == "assign"] == spans
        runs = [m.span() for m in secret_scan.HEX.finditer(text) if len(m[0]) >= 32]
        assert [(a, b) for k, a, b in secret_scan.find(text) if k == "hex"] == runs


def test_redaction_keeps_columns(spark, empty):
    rows = [(1, "a password=abcdefgh1 b", None, None, 22, "r", "k"), (2, None, None, None, None, None, None)]
    clean = secret_scan.redact(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert (clean[0].text, clean[0].n_chars, clean[0].row) == ("a [secret] b", 12, "r")
    assert clean[1].text is None
    assert secret_scan.redact(empty).columns == empty.columns


def test_mixing_meets_targets(docs, empty):
    found = mixing.mix_report(docs).fillna(-1, ["doc_id"]).toPandas()
    assert len(found) == docs.count()
    assert (found["taken"] <= 2 * found["size"]).all() and (found["target"] <= 2 * found["source_size"] + 1e-6).all()
    assert found.groupby("source_size")["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())
    for size, part in found.groupby("source_size"):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 85
    again = mixing.mix_report(docs).fillna(-1, ["doc_id"]).toPandas()
    assert Counter(zip(found.doc_id, found.taken)) == Counter(zip(again.doc_id, again.taken))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == found["taken"].sum()
    assert mixing.mix_report(empty).count() == 0


def test_quality_counts_match_plain_python(docs, empty):
    judged = quality_rules.judge(docs, docs.filter("doc_id > 12").select("doc_id")).select("row.text", "*").collect()
    assert len(judged) == docs.count()
    for r in judged:
        w = words(r.text)
        seen = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert quality_rules.keep_good(empty, empty.select("doc_id")).count() == 0


def test_every_trusted_document_counts(spark):
    rows = spark.range(20_400).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    ratios = quality_rules.log_ratios(rows, rows.select("doc_id")).first()["ratios"]
    assert max(map(abs, ratios)) < 1e-9


def test_copies_do_not_change_the_ratios(spark):
    rows = [(i, f"tree{i % 9} lake{i % 7}") for i in range(60)]
    copies = [(1000 + i, "tree1 lake1") for i in range(500)]
    one, many = (quality_rules.log_ratios(d, d.filter("doc_id < 20").select("doc_id")).first()["ratios"]
                 for d in (spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows + copies)))
    assert one == pytest.approx(many)


def test_licenses(spark, docs, empty):
    text = "Some code\n\n" + licenses.TEMPLATES[4][1].replace("Software", "software", 1) + "\n\nmore"
    rows = [(1, text), (2, "released under the MIT License"), (3, "licensed to drive"), (4, None)]
    found = {r.row.doc_id: [n.license for n in r.notices] for r in licenses.scan(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (set(found[1]), set(found[2]), found[3], found[4]) == ({"MIT"}, {"MIT"}, [], [])
    assert licenses.scan(docs).filter("size(notices) > 0").count() == licenses.scan(empty).count() == 0


def test_licenses_inside_longer_passages(spark):
    # notices made up for this test
    rows = [("Copyright 2024 Example Ltd. All rights reserved. Released under the MIT License.", {"MIT"}),
            ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
            ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
            ("Our tool is free to use under the GNU Lesser General Public License, version 2.1, and the manual, which "
             "has its own authors, is shared under CC0 1.0 with everybody.", {"LGPL-2.1", "CC0-1.0"}),
            ("This is licensed under the GNU General Public License, version 1.", set()),
            ("Licensed under the Apache License, Version 1.1.", set()),
            ("You may drive under the bridge with a valid license of the city.", set())]
    found = licenses.scan(spark.createDataFrame([(t,) for t, _ in rows], "text string")).collect()
    assert {r.row.text: {n.license for n in r.notices} for r in found} == dict(rows)
    assert all(len(r.notices) == len(dict(rows)[r.row.text]) for r in found)


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((700, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (5, x[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest(table, table.filter("vec_id % 50 = 0"), block=200).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for query, part in found.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        hits += len(set(np.argsort(-cosine)[:5]) & set(part["vec_id"]))
        assert np.allclose(cosine[part.sort_values("rank")["vec_id"]], part.sort_values("rank")["score"])
    assert len(found) == 14 * 5 and hits >= 0.9 * 14 * 5
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_collisions_find_the_nearest_among_few_candidates():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((6000, 48)) + 2 * rng.standard_normal((60, 48))[rng.integers(0, 60, 6000)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = compared = 0
    for query, found in enumerate(nearest.candidates(x, x[:100], 5)):
        hits += len(set(np.argsort(-(x @ x[query]))[:6]) & set(found))
        compared += len(found)
    assert hits >= 0.95 * 600 and compared < 0.3 * 100 * len(x)


def test_languages_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    model = language.fit(docs.filter(~held))
    right = docs.filter(held).select("lang", language.predict(F.col("text"), model).alias("p"))
    assert right.filter("p.language = lang").count() > 0.95 * right.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string").select(language.predict(F.col("text"), model).alias("p"))
    assert [r.p.language for r in odd.collect()] == ["und"] * 3


def test_language_sample_has_different_texts(spark):
    rows = [("same text", "en")] * 900 + [(f"text {i}", "en") for i in range(50)] + [("ein Text", "de")]
    table = spark.createDataFrame(rows, "text string, lang string")
    found = language.sampled(table, {"en": 51, "de": 1}, 40).collect()
    assert len(found) == len(set(found)) == 41
    assert len(language.sampled(table, {"en": 51, "de": 1}, 60).collect()) == 52


def test_only_letters_have_a_language():
    assert not language.ngram_counts(["\U0001f600\U0001f680", "\u3001\u3002\u300c", "\uff11\uff12"]).any()
    assert language.ngram_counts(["\u6f22\u5b57", "\u304b\u306a"]).any(axis=1).all()


def test_ranking_held_out(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.col("doc_id") % 3 == 0
    model = ranking.fit(docs, labels.filter(~held))
    scored = docs.join(labels.filter(held), "doc_id").select("quality", ranking.score(F.col("text"), model).alias("s"))
    assert scored.filter((F.col("s") >= 0.3) == (F.col("quality") == 1)).count() > 0.95 * scored.count()
    assert spark.createDataFrame([(None,), ("",)], "text string").select(
        ranking.score(F.col("text"), model).alias("s")).filter("s between 0 and 1").count() == 2


def test_ranking_learns_from_every_label(spark, monkeypatch):
    # made-up texts: good ones are of letters; of the poor ones a few are of digits, the others of signs
    texts = [(i, "some plain words " * 3, 1) if i % 2 else (i, ("1234 567 " if i % 100 == 0 else "## %% && ") * 5, 0) for i in range(600)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    seen, fit_pairs = [], ranking.fit_pairs

    def counted(blocks, size):
        seen.append(sum((len(r["good"]) + len(r["poor"])) // (4 * size) for r in blocks.collect()))
        return fit_pairs(blocks, size)

    monkeypatch.setattr(ranking, "fit_pairs", counted)
    monkeypatch.setattr(ranking, "BLOCK", 100)
    model = ranking.fit(rows, rows)
    assert seen == [600]
    wrong = rows.select("quality", ranking.score(F.col("text"), model).alias("s")).filter((F.col("s") >= 0.3) != (F.col("quality") == 1))
    assert wrong.count() == 0
