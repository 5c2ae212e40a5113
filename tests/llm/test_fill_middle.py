"""Fill-in-the-middle examples against a plain version, on small made-up texts."""

import hashlib
import re

import pytest

from tradelens.llm import fill_middle

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")
# Made up for the test: empty, blank and null texts, marks, part of a mark, other scripts, a very long text.
TEXTS = ["", None, " ", "a", "One two, three.\n\nFour  five é 🙂🙂 日本 <P", "has <M> inside", "<P>", "$1 \\2 \\E {3}", "x" * 70_000,
         "ab 1," * 60_000, "\r\n \x00\x85 z", "M><M", "<<<S"]
ROWS = [(i, text, "clash") for i, text in enumerate(TEXTS * 12)] + [(3, "tie tie", "clash"), (3, "tie tie", "clash"), (None, "no id", "clash")]


def plain_version(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_cuts_equal_the_plain_version(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fim string")
    got = [tuple(r) for r in fill_middle.middle_digest(docs).collect()]
    want = []
    for doc_id, text, _ in ROWS:
        *head, output, restored = plain_version(doc_id, text)
        want.append((doc_id, *head, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, restored))))
    order = lambda r: tuple((x is None, x) for x in r)
    assert sorted(got, key=order) == sorted(want, key=order)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("own", ["row", "text_", "n", "parts", "FIM"])
def test_other_columns_stay(spark, own):
    docs = spark.createDataFrame([(1, "some words", 5)], f"doc_id long, text string, `{own}` int")
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", *([own] if own != "FIM" else []), "fim"]
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert made.select("doc_id", "text").first() == (1, "some words")
