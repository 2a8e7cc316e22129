
from bibmatch.operators.lemmas import SUFFIX_RULES, lemmatize_arrays


def _brute_force_lemma(token, lexicon, exceptions):
    """Brute-force lemma choice, written directly from the rule."""
    cands = [token]
    exc = sorted(exceptions.get(token, []))
    if exc:
        cands += exc
    else:
        for suffix, repl in SUFFIX_RULES:
            if token.endswith(suffix):
                cands.append(token[: len(token) - len(suffix)] + repl)
    found = [(len(c), i, c) for i, c in enumerate(cands) if c in lexicon]
    if not found:
        return token
    best = min(found, key=lambda t: (t[0], 0 if t[1] == 0 else 1, t[2]))
    return best[2]


def test_example(spark):
    lex = spark.createDataFrame([("query",), ("mouse",), ("glass",)], "lemma string")
    exc = spark.createDataFrame([("mice", "mouse")], "form string, lemma string")
    df = spark.createDataFrame([(["queries", "mice", "glass", "was"],), ([],), (None,)], "tokens array<string>")
    out = lemmatize_arrays(df, "tokens", lex, exc).collect()
    got = {str(r.tokens): r.lemmas for r in out}
    assert got[str(["queries", "mice", "glass", "was"])] == ["query", "mouse", "glass", "was"]
    assert got[str([])] == []
    assert got["None"] is None


def test_against_brute_force(spark):
    lexicon = {"box", "bus", "wife", "man", "city", "class", "dish", "church", "woman", "news", "s"}
    exceptions = {"geese": ["goose"], "data": ["datum", "data"]}
    titles = [
        ["boxes", "buses", "wives", "men", "cities", "classes", "dishes", "churches", "women"],
        ["news", "geese", "data", "boxes", "boxes"],
        ["s", "ss", "unknown", "xes"],
    ]
    lex = spark.createDataFrame([(w,) for w in sorted(lexicon)], "lemma string")
    exc = spark.createDataFrame([(f, l) for f, ls in exceptions.items() for l in ls], "form string, lemma string")
    df = spark.createDataFrame([(t,) for t in titles], "tokens array<string>")
    out = {tuple(r.tokens): r.lemmas for r in lemmatize_arrays(df, "tokens", lex, exc).collect()}
    for t in titles:
        assert out[tuple(t)] == [_brute_force_lemma(w, lexicon, exceptions) for w in t]


def test_lemma_text_whole_table_against_brute_force(spark, small_dir):
    import os

    from bibmatch.plans.titles import lemma_text, lemmatize_tokens

    lexicon = {r.lemma for r in spark.read.parquet(os.path.join(small_dir, "lexicon.parquet")).collect()}
    exceptions = {}
    for r in spark.read.parquet(os.path.join(small_dir, "lemma_exceptions.parquet")).collect():
        exceptions.setdefault(r.form, []).append(r.lemma)
    rows = lemmatize_tokens(spark, small_dir).collect()
    for r in rows:
        if r.tokens is None:
            assert r.lemmas is None
        else:
            assert r.lemmas == [_brute_force_lemma(w, lexicon, exceptions) for w in r.tokens]
    texts = lemma_text(spark, small_dir).collect()
    assert len(texts) == len(rows)
    for r in texts:
        if r.lemma_title is not None:
            assert "  " not in r.lemma_title and r.lemma_title == r.lemma_title.strip()


def _is_shuffled(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_tokens_are_lemmatised_without_a_shuffle(spark):
    words = spark.createDataFrame([("query",)], "lemma string")
    none = spark.createDataFrame([], "form string, lemma string")
    df = spark.createDataFrame([(["queries", None],)], "tokens array<string>")
    found = lemmatize_arrays(df, "tokens", words, none)
    assert not _is_shuffled(found) and found.first().lemmas == ["query", None]


def test_prepared_titles_are_cleaned_once(spark, small_dir):
    from bibmatch.plans.titles import title_preparation

    plan = title_preparation(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Alnum") == 1 and "Join" not in plan


def test_lemma_text_joins_no_titles(spark, small_dir):
    from bibmatch.plans.titles import lemma_text

    assert "Join" not in lemma_text(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
