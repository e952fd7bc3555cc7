"""Collocations against counts made in plain Python."""

import random
import re
from collections import Counter

import pytest

from txrisk.llm import collocations as co


def expected(rows, longest, least, share, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts.update((lang, tuple(w[i:i + n])) for i in range(len(w)) for n in range(1, longest + 1) if i + n <= len(w))
    often = {p: n for p, n in counts.items() if n >= least}
    found = {}
    for (lang, p), a in often.items():
        if len(p) == 1:
            continue
        inside = [n for (other, q), n in often.items() if other == lang and len(q) > len(p)
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if any(100 * n >= share * a for n in inside):
            continue
        cuts = [(co.SCALE * a // (often[lang, p[:k]] + often[lang, p[k:]]), k) for k in range(1, len(p))]
        s, k = min(cuts)
        found.setdefault(lang, []).append((-s, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
            for lang, ranked in found.items() for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]


@pytest.fixture(scope="module")
def rows():
    # text invented for this test, with odd characters and punctuation in all places
    rng = random.Random(8)
    words = ["New", "york", "of", "the", "é", "Ä", "漢字", "a\x01", "a", "\x00", "x-y", "of the", "new york city hall"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]
    made = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    return [*made, ("en", None), ("fr", ""), (None, " .\n"), ("en", "hot " * 5000), ("es", "w" * 20_000), *made[:20]]


@pytest.mark.parametrize("longest,least,share,top", [(4, 30, 80, 2000), (4, 3, 80, 40), (3, 5, 50, 2000)])
def test_collocations_match_brute_force(spark, rows, longest, least, share, top):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n long")
    found = [tuple(r) for r in co.collocations(docs.repartition(7), longest, least, share, top).collect()]
    assert sorted(found) == sorted(expected(rows, longest, least, share, top)) and found


def test_no_documents_have_no_collocations(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert co.collocations(empty).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**15 + 7, 9 * 10**15 + 8, 10**16 + 1
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(
        co.score(*[co.F.col(c) for c in "alr"]).alias("s")).first()
    assert row.s == co.SCALE * a // (left + right)


def test_parts_and_numbers_follow_the_order_of_phrases(spark, rows):
    # many languages, so that some have no number of their own
    docs = spark.createDataFrame(rows + [(f"l{i}\x00"[:2 + i % 3], "a b c a \x00 b") for i in range(99)], "lang string, text string")
    order = co.stream_order(docs, 4, 8)
    assert 1 < len(order.cuts) < 8
    found = sorted((r.lang.encode(), r.phrase.encode(), r.part, r.number) for r in co.count_stream(docs, order).collect())
    for column in (2, 3):
        assert all(a[column] <= b[column] for a, b in zip(found, found[1:]))
    assert {r[2] for r in found} == set(range(len(order.cuts) + 1))
