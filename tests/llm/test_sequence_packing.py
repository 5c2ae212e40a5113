"""Packing of documents into sequences, on small made-up texts and lengths."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import sequence_packing

R = random.Random(11)
WORDS = "alpha beta gamma delta naïve 日本 o'clock 12 don't".split()
# Made up for the test: null, empty and blank texts, repeated rows and ids, texts of many sequences.
ROWS = [(1, None), (2, ""), (3, " \n "), (4, "tie"), (4, "tie"), (None, "no id"), (5, "alpha " * 5000), (6, "🙂 é\n" * 700)]
ROWS += [(100 + i, " ".join(R.choice(WORDS) for _ in range(R.randint(1, 60)))) for i in range(300)]


def test_pieces_hold_all_ids_and_fit(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in ROWS], "doc_id long, text string, item string, offset int").repartition(3)
    got = sequence_packing.packing_digest(docs, path, capacity=64).collect()
    want = []
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted((tuple(r)[:5] for r in got), key=order) == sorted(want, key=order)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)]).tolist()
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r.length for r in got) // 64) * 1.01 + 2
    assert sequence_packing.packing_digest(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("lengths", [[1], [10] * 7, [6] * 9, [5, 5, 4, 6, 3, 7, 10, 1, 9], [R.randint(1, 10) for _ in range(500)]])
def test_best_fit_places_each_document_once(lengths):
    for slack in (0, 2, 9):
        found = sequence_packing.best_fit(lengths, 10, slack)
        assert sorted(i for own in found for i in own) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in own) <= 10 for own in found)


def test_crossovers_keep_packings_whole_and_get_better():
    rng = np.random.default_rng(1)
    lengths = np.array([R.randint(20, 90) for _ in range(600)])
    alone = np.arange(600, dtype=np.int32)
    poor = sequence_packing._numbered([[i] for i in range(600)], 600)
    assert (poor == alone).all()
    child = sequence_packing.crossed(poor, sequence_packing.evolved([], lengths, 100, rng)[0], lengths, 100, rng)
    assert np.bincount(child, lengths).max() <= 100 and child.max() + 1 == len(np.unique(child)) < 600
    best = sequence_packing.evolved([poor], lengths, 100, rng)
    costs = [sequence_packing.cost(x, lengths, 100) for x in best]
    assert costs == sorted(costs) and costs[0] < sequence_packing.cost(poor, lengths, 100)


def test_blocks_are_packed_apart(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "BLOCK", 200)
    items = spark.range(1000).select(F.col("id").alias("item"), (F.col("id") % 37 + 1).alias("length"))
    got = sequence_packing.pack_lengths(items, 40).join(items, "item")
    assert got.count() == 1000 and got.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 40").count() == 0
    assert got.select("sequence_id").distinct().count() <= 19 * 1000 / 40 * 1.05 + 5
