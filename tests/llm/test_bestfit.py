"""Best-fit packing: whole ids, no overlap, and as tight as placing the
documents one by one."""

import os
import random
import zlib

import numpy as np

from bibmatch.llm import bestfit

WORDS = "word_bpe_49k.json"


def one_by_one(sizes, length):
    """Sequences that best fit needs when it places documents singly, from long to short."""
    gaps = []
    for size in sorted(sizes, reverse=True):
        fitting = [g for g in gaps if g >= size]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - size)
        else:
            gaps.append(length - size)
    return len(gaps)


def test_sweeps_are_as_tight_as_single_placements():
    rng = random.Random(1)
    for _ in range(60):
        length = rng.choice([7, 20, 64])
        sizes = [min(length, rng.choice([1, 2, 3, rng.randint(1, length)])) for _ in range(rng.randint(0, 300))]
        counts = np.bincount(sizes, minlength=length + 1) if sizes else np.zeros(length + 1, int)
        filled = {}
        for size, rank, first, each, base in bestfit.sweeps(counts, length):
            later = [r for s, r, *_ in bestfit.sweeps(counts, length) if s == size and r > rank]
            for k in range(min(later, default=counts[size]) - rank):
                filled.setdefault(first + k // each, []).append((base + k % each * size, size))
        assert sum(map(len, filled.values())) == len(sizes)
        for parts in filled.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at
                at += size
            assert at <= length
        assert len(filled) == one_by_one(sizes, length)


def test_documents_stay_whole(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["river", "Éclair", "x2y,", "the"]) for _ in range(rng.randint(0, 90))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "word " * 3000, 303: texts[1]}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, length int").repartition(4)
    rows = bestfit.pack_best_fit(docs, WORDS, end_id=1, length=128).collect()
    found = {}
    for r in rows:
        ids, at = np.frombuffer(r.ids, "<u2"), 0
        assert r.n_ids == len(ids) <= 128
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            found.setdefault(p.doc_id, []).append((p.piece, p.start, ids[p.offset:at].tolist()))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [(k, s, x) for k, s, x in sorted(found[i])] == [(k, s, ids[s:s + 128]) for k, s in enumerate(range(0, len(ids), 128))]
    total = sum(r.n_ids for r in rows)
    assert len(rows) <= total / 128 * 1.05 + 1
    placed = bestfit.place_documents(docs, WORDS, 1, 128).filter("doc_id = 302 and piece = 2").first()
    assert placed.ids_crc32 == zlib.crc32(np.frombuffer(placed.ids, "<u2").astype("<u4").tobytes())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bestfit.place_documents(docs, WORDS, 1).count() == 0
    assert bestfit.pack_best_fit(docs, WORDS, 1).count() == 0
