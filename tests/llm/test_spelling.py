"""Spelling variants against comparing all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from emporia.llm import spelling


def near(one, other):
    """Whether one letter is inserted, deleted or replaced."""
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    short, long = sorted((one, other), key=len)
    i = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[i + (len(short) == len(long)):] == long[i + 1:]


def expected(counts, ratio=10):
    counts = {w: n for w, n in counts.items() if n >= 2}
    out, forms = {}, {}
    for word, n in counts.items():
        found = [v for v in counts if near(word, v)]
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= ratio * n:
            forms[word] = best
        out[word] = [n, len(found)]
    for word in out:
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (word, forms.get(word), root, *out[word], counts.get(forms.get(word)))
    return sorted(out.values())


def words_of(rng, n):
    """Words that often differ by one letter, many of them with one beginning."""
    words = {"".join(rng.choices("abÀé", k=rng.randint(7, 17))) for _ in range(n // 3)}
    words |= {"abababa" + "".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(n // 3)}
    for word in sorted(words):
        at = rng.randrange(len(word))
        words.add(rng.choice([word[:at] + "b" + word[at:], word[:at] + "ÿ" + word[at + 1:], word[:at] + word[at + 1:]]))
    return {w: rng.choice([1, 2, 3, 30, 400, 5000]) for w in words if len(w) >= 7} | {"a" * n: n for n in range(7, 15)}


@pytest.mark.parametrize("shard_words", [40, 100_000])
def test_near_words_equal_all_pairs(spark, shard_words):
    counts = words_of(random.Random(shard_words), 900)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = spelling.group_variants(frame, shard_words=shard_words)
    assert sorted(tuple(r) for r in got.collect()) == expected(counts)


def test_words_of_odd_texts(spark):
    rows = [(1, "Letters, LETTERS and Ünlöved ÜNLÖVED words"), (2, None), (3, ""), (None, "without id: letters\x00letters"), (4, "9" * 50),
            (5, "straßenbahn " * 40 + "straßenbanh"), (6, "a" * 20_000), (7, "a" * 20_000)] + [(i, "someword otherword") for i in range(8, 300)]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, n int, word string")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            if len(run) >= 7:
                counts[run] += 1
    found = spelling.count_words(docs)
    assert {r.word: r.n for r in found.collect()} == counts
    assert sorted(tuple(r) for r in spelling.group_variants(found).collect()) == expected(counts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
