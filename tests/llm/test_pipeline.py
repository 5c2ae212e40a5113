"""The corpus pipeline and the classifier's votes, on small made-up tables."""

import random
import weakref

import numpy as np
import pytest

import corpus_pipeline
from tradelens.llm import byte_pairs, queries, quality_votes

R = random.Random(9)
WORDS = "river stone market letter garden winter morning bridge window story music paper number village".split()
NAMES = ["doc_id", "text", "lang", "source", "n_chars"]
# Made up to clash with the stages' own names.
CLASH = ["_id", "_text", "_gone", "_row", "row", "score", "id", "hash", "_stay", "key", "_shard"]


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n)) + "."


REPEATED = prose(12)
GOOD = [prose(30) + "\n" + prose(25) for _ in range(60)]
# Made up: junk documents, a repeated line, an exact copy, null and empty texts, a null source.
TEXTS = GOOD + ["$$$ %%% " * 20 + str(i) for i in range(30)] + [GOOD[0] + "\n" + REPEATED, GOOD[1] + " \n" + REPEATED, GOOD[5], None, ""]
ROWS = [(i, text, "en", None if i % 9 == 0 else "ab"[i % 2], len(text or "")) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(not 60 <= i < 90)) for i in range(95)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_junk_goes_and_the_rest_is_encoded(spark, base):
    got = corpus_pipeline.run(spark, base).collect()
    ids = {r.doc_id for r in got}
    assert not ids & set(range(60, 90)) and len(ids) > 30
    coder = byte_pairs.coder(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = [coder.decode(r.token_ids).decode() for r in got]
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in got)
    assert len({r.doc_id for r, text in zip(got, texts) if REPEATED in text}) <= 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stages_keep_columns_and_take_empty_tables(spark, base, name, stage):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for c in CLASH:
        docs = docs.withColumn(c, docs.doc_id * 2)
    kept = stage(spark, docs, base)
    assert kept.columns == NAMES + CLASH and stage(spark, docs.limit(0), base).count() == 0
    assert all(r[c] == 2 * r.doc_id for r in kept.collect() for c in CLASH)


def test_without_labels_every_text_stays(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality_votes.train(docs, none) is None
    assert {r.score for r in quality_votes.score_quality(docs, None).collect()} == {0.5}


def test_votes_equal_plain_nearest_neighbours():
    terms = quality_votes.Terms()
    counts = np.stack([terms.counts(x) for x in GOOD])
    labels = np.array([i % 2 for i in range(60)], float)
    voters = quality_votes.fit_voters(counts, labels, 12, 7)
    own = [terms.counts(prose(20)) for _ in range(20)] + [terms.counts(None)]
    known = [voters.place(c[None])[0] for c in counts]
    for score, c in zip(voters.score(np.stack(own)), own):
        place = voters.place(c[None])[0]
        near = sorted(((float(place @ k), i) for i, k in enumerate(known)), reverse=True)[:7]
        weight = [max(x, 1e-6) ** 8 for x, _ in near]
        want = sum(w * labels[i] for w, (_, i) in zip(weight, near)) / sum(weight) if c.any() else labels.mean()
        assert score == pytest.approx(want, rel=1e-4)


def test_a_worker_holds_one_memo():
    coder = weakref.ref(byte_pairs.coder(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    assert coder() is byte_pairs.coder(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    terms = quality_votes.known_terms()
    assert coder() is None and terms is quality_votes.known_terms()


def test_long_words_count():
    terms = quality_votes.Terms()
    assert (terms.counts("wonderful evening") != terms.counts("discounts evening")).any()
