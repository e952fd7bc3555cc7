"""Personal data against Python's patterns. All addresses and numbers are made up for these tests."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txrisk.llm import personal_data as pd_

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    found = [(m.start(), n, m.end(), m[0]) for n, (kind, p) in enumerate(PLAIN.items())
             for m in re.finditer(p, text or "") if is_valid(kind, m[0])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    parts = ["a@b.example", "jo.e@x-y.example.org", "_", "@", ".", "-", " ", "+", "(", ")", "1", "23", "0255", "300", "é", "\U0001f600",
             "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "x", "\n", "5500-0000-0000-0004", "1.2.3", "@a.b"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    return [None, "", *made, "x" * 100_000, "1" * 50_000, "a@" + "b." * 20_000, " 10.1.2.3" * 3000]


def test_entities_are_those_of_the_plain_patterns(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for doc_id, found in docs.select("doc_id", F.transform(pd_.entities(F.col("text")), lambda e: F.struct(
            e["start"], e["kind"], e["end"], e["value"]))).collect():
        assert [tuple(s) for s in found] == expected(texts[doc_id]), texts[doc_id][:200]


def corpus():
    rng = random.Random(6)
    filler = "amber basil cedar delta ember fjord grove heron inlet jetty".split()
    some = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    rows = [f"{some(30)} Quillon 77 wrote from q@mail.example {some(30)} end{i}" for i in range(5)]
    rows += [f"{some(20)} Quillon {some(20)} {i}" for i in range(2)] + [some(40) + f" plain{i}" for i in range(200)]
    rows += [f"{some(10)} copied{0} once@mail.example {some(3)}"] * 1 + ["Same words here same@mail.example again"] * 9
    return rows


def test_telling_words_follow_from_the_counts(spark):
    rows = corpus()
    texts = sorted(set(rows))
    near, held, used = defaultdict(set), defaultdict(set), defaultdict(set)
    for k, text in enumerate(texts):
        for w in re.findall(r"\w+", text.lower()):
            used[w].add(k)
        for m in re.finditer(PLAIN["email"], text):
            held[m[0]].add(k)
            for w in re.finditer(r"\w+", text):
                if (m.end() <= w.start() and w.end() < m.end() + pd_.NEAR) or (
                        w.end() <= m.start() and (w.start() > m.start() - pd_.NEAR or m.start() < pd_.NEAR)):
                    near[m[0], w[0].lower()].add(k)
    n, flagged = len(texts), {}
    for (c, t), both in near.items():
        told = math.log(len(both) * n / (len(held[c]) * len(used[t]))) / math.log(n / len(held[c]))
        if len(both) >= pd_.MIN_TEXTS and told >= pd_.GENERALIZE:
            flagged[t] = "removed" if told >= pd_.REMOVE else "general"
    assert flagged["wrote"] == "removed" and flagged["quillon"] == "general" and "same" not in flagged
    docs = spark.createDataFrame([(i, t, "k", "r") for i, t in enumerate(rows)], "doc_id long, text string, key string, row string")
    for row in pd_.scan(docs).collect():
        text = row.row.text
        found = {(text[s["start"]:s["end"]].lower(), pd_.KINDS[s["kind"]]) for s in row.spans if s["kind"] > 3}
        assert found == ({(t, k) for t, k in flagged.items() if t in re.findall(r"\w+", text.lower())} if "q@mail" in text else set())
    clean = {r.doc_id: r for r in pd_.sanitize(docs).collect()}
    assert "[name]" in clean[0].text and "[email]" in clean[0].text and "wrote" not in clean[0].text and clean[0].key == "k"
    assert all(clean[i].text == rows[i] for i in range(5, 207))
    assert clean[210].text == "Same words here [email] again"


def test_no_documents(spark):
    assert pd_.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
