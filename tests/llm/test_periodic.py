"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest

from bibmatch.llm import periodic


def all_runs(words):
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            s, e = i, j + q
            shorter = any(all(words[k] == words[k + d] for k in range(s, e - d)) for d in range(1, q))
            if j > i and e - s >= max(6, 4 * q) and not shorter:
                found.append((s, e - s, q))
            i = j + 1
    return sorted(found)


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        base = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 8))]
        words += base * rng.randint(1, 6) + base[:rng.randint(0, len(base))]
    return words


def test_runs_equal_those_of_all_periods():
    rng = random.Random(4)
    for _ in range(800):
        words = made_up_words(rng)
        assert periodic.word_runs(np.array(words)) == all_runs(words)


def test_a_long_period_is_found_in_time_and_whole():
    rng = random.Random(5)
    base = [rng.randrange(9000) for _ in range(5000)]
    assert periodic.word_runs(np.array(base * 5 + base[:10])) == [(0, 25010, 5000)]


def test_documents(spark):
    rng = random.Random(6)
    texts = {i: "\t ".join(f"w{w}" for w in made_up_words(rng)) for i in range(60)}
    texts |= {100: None, 101: "", 102: "  ", 103: "no run here", 104: "a " * 30000, 105: texts[0]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string").repartition(3)
    rows = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = (text or "").split()
        want = all_runs(words) if len(words) < 1000 else [(0, 30000, 1)]
        assert [(r.start, r.length, r.period) for r in rows[i].runs] == want
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_digests_of_a_text_without_runs(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "x y x y x y x y z z z z z z")], "doc_id long, text string")
    none, two = periodic.run_digests(docs).orderBy("doc_id").collect()
    assert none[:5] == (1, 0, None, None, None) and none.exponent_milli is None and none.runs_sha256 == periodic_sha("")
    assert two[:6] == (2, 2, 0, 8, 2, 4000) and two.runs_sha256 == periodic_sha("0,8,2\n8,6,1\n") and two.collapsed_sha256 == periodic_sha("x y z")


def periodic_sha(text):
    import hashlib

    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", [periodic.periodic_runs, periodic.run_digests])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
