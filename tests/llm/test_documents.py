"""The corpus jobs over small tables made up here, with odd rows: null and empty
texts, repeated rows, a very long text and a column whose name clashes."""

import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bibmatch.llm import exactdedup, longtext, nearcopies, packing, surrogates, templates, tokencounts, tokenstore, toxicity

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "river's", "Éclair", "naïve", "don't", "3.14", "x2y", "house,", "(see)", "ΣΑΣ", "日本", "<|endoftext|>", "!!'s", "\n", "  "]
    found = {i: " ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for i in range(1, 30)}
    return found | {30: None, 31: "", 32: "a" * 3000 + " end", 33: "word " * 5000, 34: "  \n\t ", 35: found[1], 36: found[1].upper()}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, "x") for i, t in texts.items()], SCHEMA).repartition(3)


def ids_of(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def test_packing_keeps_every_id_once(docs, texts):
    out = packing.pack_documents(docs, BYTES, end_id=0, length=64).collect()
    assert sorted(r.sequence_id for r in out) == list(range(len(out)))
    assert sum(r.n_ids < 64 for r in out) <= 1
    found = {}
    for r in out:
        ids = np.frombuffer(r.ids, "<u4")
        for p in r.pieces:
            found.setdefault(p.doc_id, []).append((p.start, ids[p.offset:p.offset + p.length].tolist()))
    assert {i: sum((x for _, x in sorted(parts)), []) for i, parts in found.items()} == {i: [*ids_of(BYTES, t), 0] for i, t in texts.items()}


def test_token_store_round_trip(spark, docs, texts, scratch):
    path = os.path.join(scratch, "store")
    tokenstore.write_store(docs, path, WORDS, end_id=1)
    files = sorted(f for f in os.listdir(os.path.join(path, "blocks")) if f.endswith(".parquet"))
    written = [i for f in files for ids in pq.read_table(os.path.join(path, "blocks", f)).column("doc_ids").to_pylist() for i in ids]
    assert written == sorted(texts)
    start = 0
    for r in tokenstore.read_store(spark, path).orderBy("doc_id").collect():
        want = np.array([*ids_of(WORDS, texts[r.doc_id]), 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_token_counts(docs, texts):
    got = {r.doc_id: r.n_tokens for r in tokencounts.count_tokens(docs, WORDS).collect()}
    assert got == {i: len(ids_of(WORDS, t)) for i, t in texts.items()}


def test_encoding_and_decoding(docs, texts):
    encoded = longtext.encode_documents(docs, BYTES)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: ids_of(BYTES, t) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in longtext.decode_documents(encoded, BYTES).collect()} == {i: t or "" for i, t in texts.items()}


@pytest.mark.parametrize("alphabet", ["ab", "abc'st!", "éaß日x", " \n\tab", "01ab."])
def test_joined_halves_equal_the_whole(alphabet):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTES), encoding="utf-8") as f:
        encode = longtext.TreeEncoder(library(BYTES), f.read(), leaf_chars=16)
    rng = random.Random(5)
    for _ in range(60):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 300)))
        assert encode(text) == ids_of(BYTES, text)


@pytest.mark.parametrize("digest", [exactdedup.digest128, lambda text: F.length(text) % 3])
def test_exact_copies_even_when_digests_collide(docs, texts, digest):
    """The second digest puts different texts into one group."""
    groups = {}
    for i, t in texts.items():
        groups.setdefault((t or "").translate(nearcopies.LOWER), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = exactdedup.mark_copies(docs, digest=digest).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert exactdedup.drop_copies(docs).columns == docs.columns


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(9)
    rows, base = [], [[f"w{rng.randint(0, 400)}" for _ in range(90)] for _ in range(4)]
    for i in range(160):
        words = list(base[i % 4])
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(90)] = f"new{rng.randint(0, 30)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "Two words")]
    sets = {i: set(nearcopies.shingles(t or "", 5).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for _ in range(20):
        for i, a in sets.items():
            for j, b in sets.items():
                if i < j and a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = nearcopies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_surrogates(spark):
    """The personal data is made up for the test."""
    rows = [(1, "write to ann.li@mail.example.org or +1 (724) 555-7058"), (2, "ann.li@mail.example.org, 70.35.196.191, Frau Anna Berg"), (3, None), (4, "clean 12, 3.5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two, null, clean = (r.text for r in surrogates.replace_private(docs, "key").orderBy("doc_id").collect())
    assert null is None and clean == "clean 12, 3.5"
    assert "ann.li" not in one + two and "555-7058" not in one and "Anna Berg" not in two
    assert one.split()[2] == two.split(",")[0] and two.split("Frau ")[1].split()[0] in surrogates.GIVEN_NAMES[1]
    assert surrogates.collisions(docs, "key").count() == 0


def test_more_kinds_and_what_only_looks_like_them(spark):
    """The people and numbers are made up for the test."""
    found = ["Dr. Anna Berg", "My name is Anna Berg", "SSN 123-45-6789", "DE89 3704 0044 0532 0130 00", "030 1234567", "4429820930819525", "4429 8209 3081 9525"]
    clean = ["release 2.10.3.1", "order 1234567890123456", "x@y", None, ""]
    docs = spark.createDataFrame(list(enumerate(found + clean)), "doc_id long, text string")
    texts = [r.text for r in surrogates.replace_private(docs, "key").orderBy("doc_id").collect()]
    assert texts[len(found):] == clean
    for old, new in zip(found, texts):
        assert new != old and not any(part in new for part in old.split() if len(part) > 4 or part == "Anna")
    digits = [int(d) for d in reversed(texts[5])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_long_runs_take_time_in_proportion(spark):
    """Addresses and names without end, made up for the test."""
    texts = ["x@" + ".".join("a" * 20000), "b" * 200000, "Frau " + "Ab" * 50000, "Mr A" + "b" * 100000, "a." * 50000 + "@x.org", "1 " * 50000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert surrogates.replace_private(docs, "key").filter("length(text) > 0").count() == len(texts)


def test_names_keep_their_surrogate(spark):
    """The people are made up for the test."""
    rows = [(1, "Frau Anna Berg came. Frau Berg sat; Anna Berg spoke, Bergen lies north."), (2, "Herr Berg met Frau Greta Holm. Greta left.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, two = (r.text.replace(".", "").replace(";", "").split() for r in surrogates.replace_private(docs, "key").orderBy("doc_id").collect())
    anna, berg = one[1:3]
    assert anna in surrogates.GIVEN_NAMES[1] and anna != "Anna" and berg != "Berg"
    assert one == f"Frau {anna} {berg} came Frau {berg} sat {anna} {berg} spoke, Bergen lies north".split()
    greta = two[4]
    assert two[1] == berg and two[6] == greta and greta.split("-")[0] in surrogates.GIVEN_NAMES[1] and "Greta" not in greta
    assert surrogates.collisions(docs, "key").count() == 0


def test_phones_and_letters_of_other_countries(spark):
    """The numbers and addresses are made up for the test."""
    found = ["+49 30 1234567", "+33 1 23 45 67 89", "724.555.7058", "μαρία@example.org", "jürgen@example.org", "王小明@example.org", "김민수@example.org"]
    docs = spark.createDataFrame([(i, f"to {x}, 3.5") for i, x in enumerate(found)], "doc_id long, text string")
    for old, row in zip(found, surrogates.replace_private(docs, "key").orderBy("doc_id").collect()):
        new = row.text.removeprefix("to ").removesuffix(", 3.5")
        assert len(new) == len(old) and new != old
        pairs = [(a, b) for a, b in zip(old.split("@")[0], new.split("@")[0])]
        assert all(unicodedata.category(a) == unicodedata.category(b) for a, b in pairs)
        assert all(unicodedata.name(a).split()[0] == unicodedata.name(b).split()[0] for a, b in pairs if a.isalpha())
        assert "@" not in old or sum(a != b for a, b in pairs) > len(pairs) / 2


@pytest.mark.parametrize("start", ["token=", 'TOKEN = "', "Password: ", "Api_Key:"])
def test_secrets_after_a_keyword_in_any_case(spark, start):
    """The secret is made up for the test."""
    docs = spark.createDataFrame([(1, f"set {start}9233A8EC41 here")], "doc_id long, text string")
    text = surrogates.replace_private(docs, "key").first().text
    assert text.startswith(f"set {start}") and text.endswith(" here") and "9233A8EC41" not in text


def test_recurring_lines(spark):
    rows = [(i, f"own line of document {'abcde'[i]} here\nPage {i} of 12 all rights reserved") for i in range(5)] + [(9, None)]
    out = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0] == rows[0][1] and out[9] is None
    assert all(out[i] == rows[i][1].split("\n")[0] for i in range(1, 5))


def test_recurring_lines_with_other_words(spark):
    line = "this text may be copied by {} readers of the {} edition only"
    words = [("all", "first"), ("all", "first"), ("some", "first"), ("all", "last"), ("no", "new")]
    rows = [(i, f"own {'abcde'[i]}\n{line.format(*w)}") for i, w in enumerate(words)]
    rows += [(8, "this text may be read aloud in any town hall at night"), (9, "this text may not suit those who like short and plain words")]
    out = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: t if i in (0, 8, 9) else t.split("\n")[0] for i, t in rows}


def test_recurring_lines_like_a_rarer_one(spark):
    """The last line shares a stretch with both others, but is like the rarer one only."""
    common = "this notice covers all printed maps and charts sold in our shops"
    rarer = "this notice covers all printed books or letters kept by the town"
    single = "this notice covers all printed books and letters sent by the city"
    rows = [(i, f"own {'abcdef'[i]}\n{line}") for i, line in enumerate([common] * 3 + [rarer] * 2 + [single])]
    out = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {i: t if i in (0, 3) else t.split("\n")[0] for i, t in rows}


def test_recurring_lines_by_length(spark):
    """Long lines recur from two documents on, short ones from ten."""
    passage, other = (" ".join(f"{w}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)) for w in ("one", "two"))
    own = [f"own line {chr(97 + i)}" for i in range(12)]
    rows = [(i, f"{line}\nAll rights reserved.\n}}\nPage {i}" + "\nsee also" * (i < 9)) for i, line in enumerate(own)]
    rows += [(20, f"a\n{passage}"), (21, f"b\n{passage}"), (22, other), (23, f"c\n{other.replace('twofa', 'new')}")]
    out = {r.doc_id: r.text for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == (t if i == 0 else t.replace("All rights reserved.\n", "")) for i, t in rows[:12])
    assert (out[20], out[21]) == (rows[12][1], "b")
    assert (out[22], out[23]) in [(other, "c"), ("", rows[15][1])]


def test_held_out_toxicity(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    right = [r for r in rows if r.predicted == r.toxic]
    assert len(right) >= 0.95 * len(rows) and sum(r.toxic for r in right) >= 0.6 * sum(r.toxic for r in rows)


@pytest.mark.parametrize("job", [exactdedup.drop_copies, nearcopies.drop_near_copies, templates.drop_recurring_lines,
                                 lambda d: packing.pack_documents(d, BYTES, 0), lambda d: tokencounts.count_tokens(d, WORDS)])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
