"""Vector codes against a plain version of the same rounds, on small made-up vectors."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from tradelens.llm import vector_codes

R = random.Random(5)
DDL = "vec_id long, embedding array<float>, label int, entry string"


def vector(n=32, spread=1.0):
    return [R.gauss(0, spread) for _ in range(n)]


HOT = vector()
# Made up for the test: copies, repeated and null ids, null and non-finite components, huge and short vectors.
ROWS = [(i, vector(), R.choice([0, 1, None]), "clash") for i in range(300)] + [(i, HOT, 1, "clash") for i in range(300, 500)]
ODD = [(None, vector(), 2, ""), (5, vector(), 2, ""), (501, None, 0, ""), (502, [None] + vector(31), 0, ""), (503, [math.nan] * 32, 0, ""),
       (504, [math.inf] + vector(31), 0, ""), (505, [1e30] + vector(31), 0, ""), (506, vector(20), None, ""), (507, [], None, "")]


def plain_version(rows, parts=16, entries=64, rounds=2):
    kept = []
    for vec_id, x, label, _ in rows:
        if x is not None and all(v is not None and math.isfinite(v) for v in x):
            x = [max(-(1 << 26), min(1 << 26, math.floor(256 * v))) for v in x]
            kept.append((vec_id, tuple(x + [0] * (32 - len(x))), label))
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    w = 32 // parts
    cut = lambda x: [x[i:i + w] for i in range(0, 32, w)]
    books = [[cut(x)[p] for _, x, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((i - j) ** 2 for i, j in zip(a, b))
    near = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, x, _ in kept:
                members[near(cut(x)[p], book)].append(cut(x)[p])
            books[p] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e])) if e in members else old for e, old in enumerate(book)]
    out, by_label = [], defaultdict(int)
    for vec_id, x, label in kept:
        code = [near(part, book) for part, book in zip(cut(x), books)]
        error = sum(far(part, book[e]) for part, book, e in zip(cut(x), books, code))
        by_label[label] += error
        out.append([vec_id, bytes(code).hex(), error, label])
    digest = hashlib.sha256(",".join(str(v) for book in books for e in book for v in e).encode()).hexdigest()
    return [(i, code, error, by_label[label], digest) for i, code, error, label in out]


@pytest.mark.parametrize("rows, rounds", [(ROWS, 2), (ROWS, 3), (ROWS[:9], 2), (ROWS + ODD, 2), ([], 2)])
def test_codes_equal_the_plain_version(spark, monkeypatch, rows, rounds):
    monkeypatch.setattr(vector_codes, "MEMBERS", 64)  # several salts
    # vectors are floats in the table: the plain version has to see the same numbers
    table = spark.createDataFrame(rows, DDL).repartition(3)
    seen = [tuple(r) for r in table.collect()]
    got = [tuple(r) for r in vector_codes.code_report(table, rounds=rounds).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(plain_version(seen, rounds=rounds), key=order)


def test_codes_stand_for_near_vectors(spark):
    vectors = vector_codes.whole_vectors(spark.createDataFrame(ROWS, DDL))
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, books)
    assert coded.columns == ["vec_id", "label", "entry", "vector", "code", "error"]
    for row in coded.withColumn("near", vector_codes.decoded_vector("code", books)).limit(50).collect():
        off = sum((v / 256 - n) ** 2 for v, n in zip(row.vector, row.near))
        assert off < 2 * row.error / 256 ** 2 + 0.01
