"""Operators of the corpus package against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import (byte_pairs, components, fuzzy_lines, line_words, quality_votes, shards, simhash_groups, source_mix, storage,
                           text_tries, token_counts, token_files, vector_search)

DDL = "doc_id long, text string, source string, shard string, _extra int"
R = random.Random(7)
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu naïve 日本 o'clock 12 don't we'll".split()


def prose(n):
    return " ".join(R.choice(WORDS) for _ in range(n))


BASE = prose(120)
# Made up for the test: nulls, empty and blank texts, odd spacing, repeated rows and ids, a long text.
ROWS = [(1, BASE, "a"), (2, BASE, "a"), (3, BASE + " omega", None), (4, "", "b"), (5, None, "b"), (6, "  \n\t ", "b"),
        (7, "A  b\n\n c <|endoftext|>  ", "é"), (8, "x" * 5000, "b"), (9, prose(20000), "a"), (10, "tie", "a"), (10, "tie", "a"),
        (10, "other text", None), (None, "no id", "b"), (None, BASE, None), (-3, "a　b   c", "a"), (11, "🙂 🙂🙂 " * 9, "c")]
ROWS += [(100 + i, "\n".join(prose(R.randint(1, 30)) for _ in range(R.randint(1, 4))), R.choice("abc")) for i in range(60)]
ROWS = [(*row, "clash", 1) for row in ROWS]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DDL)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_the_library_ids(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    table = token_files.write_token_files(docs, f"{tmp_path}/all", path)
    got = sorted(token_files.read_token_files(spark, f"{tmp_path}/all").collect(), key=lambda r: r.start)
    ids = {i: [] for i, *_ in ROWS}
    for doc_id, text, *_ in ROWS:
        code = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        ids[doc_id].append((len(code), zlib.crc32(code.tobytes())))
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    found = defaultdict(list)
    for r in got:
        found[r.doc_id].append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in ids.items()}
    shard = table.orderBy("shard").first()
    reader = token_files.ShardReader(shard.path)
    assert sum(len(reader.document(i)) for i in range(shard.n_docs)) == shard.n_ids
    token_files.write_token_files(none, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [7, 7, 900, 10**9], sorted(R.randrange(10**6) for _ in range(9000))])
def test_boundaries_in_little_space(values):
    head, data = token_files.EliasFano.of(np.array(values, np.int64)).dump()
    own = token_files.EliasFano.load(head, data)
    assert own.slice(0, len(values)).tolist() == values
    assert [own.select(i) for i in range(0, len(values), 7)] == values[::7]
    assert own.slice(len(values) // 2, len(values)).tolist() == values[len(values) // 2:]
    if len(values) > 1000:
        assert len(data) * 8 < len(values) * (3 + math.log2(values[-1] / len(values)))


def test_token_counts_follow_the_library(spark, docs, none):
    import sentencepiece
    from tokenizers import Tokenizer, models, normalizers
    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    got = docs.select("text", token_counts.token_count("text", path).alias("n")).collect()
    assert all(r.n == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in got)
    assert none.select(token_counts.token_count("text", path)).count() == 0


def test_equal_scores_take_the_longer_last_piece():
    from tokenizers import Tokenizer, models, normalizers
    pieces = [("▁", -1.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("▁a", -3.0), ("ba", -4.0), ("b▁a", -3.0), ("<unk>", -9.0)]
    for some in (pieces, pieces[:6] + pieces[7:]):
        tokenizer = Tokenizer(models.Unigram(some, len(some) - 1, False))
        tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
        own = token_counts.UnigramCounter(some, False)
        for _ in range(500):
            text = "".join(R.choice("ab c日") for _ in range(R.randint(0, 12)))
            assert own.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_byte_pairs_round_trip(docs, none):
    import tiktoken
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(docs, path)
    got = encoded.select("text", "token_ids", byte_pairs.decode_ids("token_ids", path).alias("back")).collect()
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "")
    digest = Counter(tuple(r)[1:] for r in byte_pairs.coding_digest(docs, path).collect())
    assert digest == Counter((len(r.token_ids) // 4, hashlib.sha256(r.token_ids).hexdigest(), hashlib.sha256(r.back).hexdigest()) for r in got)
    assert byte_pairs.coding_digest(none, path).count() == 0


def test_merges_of_many_pieces_keep_the_library_order():
    import tiktoken
    ranks = byte_pairs.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", "a" * 777, "the" * 3000, " " * 999 + "b", "\n\n  \n", "日本語" * 500]
    texts += ["".join(R.choice("aabcdet hinors\u00e9 \n1.'日") for _ in range(R.randrange(200))) for _ in range(2000)]
    for text, ids in zip(texts, byte_pairs.BytePairs(ranks).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert byte_pairs.merge([], ranks) == []


def test_shards_are_even_and_gapless(spark, docs, none):
    got = shards.document_places(docs, shards=5).collect()
    assert len(got) == len(ROWS) and {r.law for r in got} == {"rows"}
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r.slot)
    assert sorted(by) == [0, 1, 2, 3, 4] and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in by.values())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS)
    assert shards.document_places(none).count() == 0
    full = shards.shuffle_into_shards(docs, 3)  # its own column "shard" is replaced
    assert full.columns == ["doc_id", "text", "source", "_extra", "shard", "slot"] and full.count() == len(ROWS)


def test_shards_keep_columns_of_any_name(spark):
    names = ["block", "row", "at", "code", "place", "chunk", "_row", "SLOT"]  # made up to clash with the operator's own
    frame = spark.createDataFrame([tuple(range(i, i + 8)) for i in range(40)], names)
    got = shards.shuffle_into_shards(frame, 3)
    assert got.columns == [*names[:-1], "shard", "slot"]
    assert sorted(tuple(r)[:7] for r in got.collect()) == [tuple(range(i, i + 7)) for i in range(40)]


def test_whole_documents_go_to_shards(docs, monkeypatch):
    moved, shuffle = [], shards.shuffle_into_shards
    monkeypatch.setattr(shards, "shuffle_into_shards", lambda rows, *a: moved.append(rows.columns) or shuffle(rows, *a))
    assert shards.document_places(docs, shards=5).count() == len(ROWS)
    assert moved == [docs.columns]


def test_matrix_counts_are_hypergeometric(spark):
    n = 4000
    frame = spark.range(n).select(shards.hypergeometric(F.lit(60), F.lit(20), F.lit(15), (F.col("id") + 0.5) / n).alias("k"))
    got = Counter(r.k for r in frame.collect())
    for k in range(16):
        p = math.comb(20, k) * math.comb(40, 15 - k) / math.comb(60, 15)
        assert abs(got[k] / n - p) < 2 / n


def test_line_fingerprints(spark):
    texts = [" ".join(map(hex, R.sample(range(10**6), n))) for n in (1, 2, 5, 63, 64, 999, 6000)] + ["a " * 32000]
    frame = spark.createDataFrame([(i, i, 0, t) for i, t in enumerate(texts)], "_id long, _text long, _at int, text string")
    hashes = {r._id: r.h for r in frame.select("_id", fuzzy_lines.word_hashes("text").alias("h")).collect()}
    for r in fuzzy_lines.fingerprints(frame, fuzzy_lines.word_ranks(frame), 0.8).collect():
        own, want = hashes[r._id], [0] * len(fuzzy_lines.MARKS)
        for h in own:
            want[(h >> 6) % len(want)] ^= 1 << (h & 63)
        assert [r[m] % (1 << 64) for m in fuzzy_lines.MARKS] == want and r.n == len(own)
        assert len(r["keys"]) == min(len(set(zip(own, own[1:]))), len(own) * 2 // 5 + 1)


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    def files():
        folders = {str(f.getAbsolutePath()) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()}
        return sum(name.startswith("shuffle_") for top in folders for _, _, names in os.walk(top) for name in names)
    before = files()
    table = storage.written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "seven")
    for _ in range(50):  # they are deleted in the background
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and table.count() == 7


def test_long_near_lines_share_more_keys(spark):
    # Made up for the test: lines of 50 to 400 words and a copy of each with as many edits as allowed.
    texts = []
    for n in (50, 100, 400):
        words = [f"w{R.randint(0, 500)}" for _ in range(n)]
        other = list(words)
        for at in R.sample(range(n), n // 5):
            other[at] = f"v{at}"
        texts += [" ".join(words), " ".join(other)]
    frame = spark.createDataFrame([(i, i, 0, t) for i, t in enumerate(texts)], "_id long, _text long, _at int, text string")
    got = {r._id: r for r in fuzzy_lines.fingerprints(frame, fuzzy_lines.word_ranks(frame), 0.8, spare=0.04).collect()}
    for i in range(0, len(texts), 2):
        a, b = got[i], got[i + 1]
        assert min(a.shared, b.shared) == a.n // 25 + 1 <= len(set(a["keys"]) & set(b["keys"]))


def test_shared_runs_leave_only_lines_that_can_be_near(spark):
    # Made up for the test: lines of 6 to 80 words, every other one with a copy that has as many edits as allowed.
    texts = []
    for i in range(150):
        words = [f"w{R.randint(0, 400)}" for _ in range(R.randint(6, 80))]
        texts.append((2 * i, words))
        if i % 2:
            other = list(words)
            for at in R.sample(range(len(words)), len(words) // 5):
                other[at] = f"v{at}"
            texts.append((2 * i + 1, other))
    docs = spark.createDataFrame([(i, i, " ".join(t)) for i, t in texts], "_id long, _text long, text string")
    lines = line_words.line_table(docs, 0.8)
    shared = {r.low: r.shared for r in line_words.shared_runs(lines, 0.8).collect()}
    left = {r._id for r in lines.collect() if shared.get(r.line & 0xFFFFFFFF, 0) >= r.common}
    near = {i + j for i, _ in texts if i % 4 == 2 for j in (0, 1)} & {i for i, _ in texts}
    assert near <= left and len(left - near) <= 10


def test_repeated_lines_stay_once(spark, docs, none):
    long = " ".join(f"word{i}" for i in range(300))
    own, other = "this line is only here once", "and so is this one alone"
    rows = [(3, f"{own}\n{long}\nshort one", "a"), (1, long.upper() + "!", "a"), (2, f"{other}\n{long} more\nshort one\n", "a"),
            (4, long, "b"), (5, None, "b"), (6, "", "b"), (7, "short one", "b"), (None, other, "b")]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], DDL)
    got = {r.doc_id: r.text for r in fuzzy_lines.drop_repeated_lines(frame).collect()}
    assert got == {None: other, 2: "short one\n", 1: long.upper() + "!", 3: own, 5: None, 6: ""}
    assert fuzzy_lines.drop_repeated_lines(docs).columns == docs.columns
    assert fuzzy_lines.drop_repeated_lines(none).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_similarity(spark):
    pairs = []
    for _ in range(300):
        a = [R.choice("abc") for _ in range(R.randint(0, 40))]
        b = [x for x in a if R.random() > 0.1]
        b.insert(R.randint(0, len(b)), "z" * R.randint(0, 5))
        pairs.append(("".join(a), "".join(b)))
    for r in spark.createDataFrame(pairs, "a string, b string").select("*", fuzzy_lines.similar("a", "b", 0.8).alias("ok")).collect():
        assert r.ok == (distance(r.a, r.b) <= math.floor(max(len(r.a), len(r.b)) * 0.2 + 1e-9)), (r.a, r.b)


def test_pivots_lose_no_link_between_lines(spark):
    # Made up for the test: chains of variants of a few long lines.
    texts = []
    for base in range(4):
        words = [f"{base}w{i}" for i in range(200)]
        for i in range(40):
            words = [f"{base}v{i}" if R.random() < 0.005 else w for w in words]
            texts.append(" ".join(words))
    texts = sorted(set(texts))
    frame = spark.createDataFrame([(i, t, "a", "clash", 1) for i, t in enumerate(texts)], DDL)

    def linked(i, j):
        return sum(a != b for a, b in zip(texts[i].split(), texts[j].split())) <= 40
    groups = groups_of([(i, j) for i in range(len(texts)) for j in range(i + 1) if linked(i, j)])
    assert 4 <= len(set(groups.values())) < len(texts) / 2
    assert {r.doc_id for r in fuzzy_lines.drop_repeated_lines(frame).collect()} == set(groups.values())


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_all_lines_of_the_edit_similarity_are_linked(spark, similarity):
    # Made up for the test: lines of 5 to 40 words, each with variants about as far away as the limit.
    texts = []
    for base in range(60):
        words = [R.choice(("the", "of", f"w{R.randint(0, 300)}")) for _ in range(R.randint(5, 40))]
        for _ in range(3):
            other = list(words)
            for _ in range(R.randint(0, round(len(words) * (1.1 - similarity)))):
                at = R.randrange(len(other))
                other[at:at + R.randint(0, 1)] = [f"v{R.randint(0, 300)}"] * R.randint(0, 1)
            texts.append(other)
    texts = sorted({tuple(t) for t in texts if len(t) >= 5})
    frame = spark.createDataFrame([(i, " ".join(t), "a", "clash", 1) for i, t in enumerate(texts)], DDL)
    groups = groups_of([(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts[:i + 1])
                        if distance(a, b) <= math.floor(max(len(a), len(b)) * (1 - similarity) + 1e-9)])
    assert {r.doc_id for r in fuzzy_lines.drop_repeated_lines(frame, similarity=similarity).collect()} == set(groups.values())


def groups_of(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            x = stack.pop()
            if x not in out:
                out[x] = start
                stack.extend(near[x])
    return out


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1050)] + [(5, 5), (-7, 2000), (2000, -7)]
    edges += [(R.randrange(3000, 3200), R.randrange(3000, 3200)) for _ in range(90)]
    got = components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = {k: v for k, v in groups_of(edges).items()}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_anchors_miss_no_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    codes = {int(x) for x in base}
    for x in base.tolist():
        for _ in range(8):
            codes.add(x ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 4)).tolist())))
    codes = [x - (1 << 64) if x >> 63 else x for x in codes]
    got = simhash_groups.links(spark.createDataFrame([(x,) for x in codes], "fingerprint long"), 2)
    want = {(min(a, b), max(a, b)) for i, a in enumerate(codes) for b in codes[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in got.collect()} == want


def test_near_duplicate_groups(spark, docs, none):
    import xxhash

    def code(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        own = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))
    codes = [(i, code(t)) for i, t, *_ in ROWS]
    groups = groups_of([(a, b) for i, (_, a) in enumerate(codes) for _, b in codes[:i + 1] if (a ^ b).bit_count() <= 2])
    first = {}
    for i, c in codes:
        if i is not None:
            first[groups[c]] = min(i, first.get(groups[c], i))
    got = Counter(tuple(r) for r in simhash_groups.near_duplicate_groups(docs).collect())
    assert got == Counter((i, f"{c:016x}", first.get(groups[c])) for i, c in codes)
    kept = simhash_groups.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups.values()))
    assert simhash_groups.near_duplicate_groups(none).count() == 0


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, t, *_ in ROWS:
        groups[t or ""].append(i)
    got = text_tries.exact_duplicates(docs).collect()
    want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
                   for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert text_tries.exact_duplicates(none).count() == 0


@pytest.mark.parametrize("budget", [1 << 40, 3000, 500])
def test_tries_spill_by_subtree(budget):
    entries = [(bytes(R.choices(b"ab", k=R.randint(0, 9))) * R.choice((1, 30)), R.choice((None, *range(99))), R.randint(1, 3))
               for _ in range(1500)]
    want = {}
    for text, owner, n in entries:
        best, rows = want.get(text, (None, 0))
        want[text] = (owner if best is None or owner is not None and owner > best else best, rows + n)
    got = list(text_tries.owners(iter(entries), budget))
    assert {t: (o, n) for t, o, n in got} == want and len(got) == len(want)


def test_targets_stop_at_twice_the_source():
    assert source_mix.source_targets([100, 100, 100]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_mix.source_targets([10, 0, 1000]) == pytest.approx([20, 0, 1495])
    assert source_mix.source_targets([]) == []


def test_quotas_are_split_exactly():
    quotas = np.array([100, 0, 7, 513])
    got = source_mix.split_quotas(quotas, 12, np.random.default_rng(1))
    assert got.sum(axis=0).tolist() == quotas.tolist() and np.ptp(got.sum(axis=1)) <= 1 and (got >= 0).all()


def test_mix_reaches_its_targets(spark, docs, none):
    rows = [(i, prose(R.choice((1, 3, 10, 300))), R.choice("aaaaaabbbcd")) for i in range(3000)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], DDL)
    got = source_mix.mix_report(frame, shards=8).toPandas()
    source = {i: s for i, _, s in rows}
    by = got.assign(source=got.doc_id.map(source)).groupby("source").agg({"taken": "sum", "size": "sum", "source_size": "first", "target": "first"})
    assert (by["size"] == by.source_size).all() and ((by.taken - by.target).abs() <= 150).all()  # half the longest
    assert by.target.sum() == pytest.approx(1.5 * by.source_size.sum())
    assert (got.taken <= 2 * got["size"]).all() and (got.taken % got["size"].clip(lower=1) == 0).all()
    again = source_mix.mix_report(frame.repartition(5), shards=8).toPandas()
    assert got.sort_values("doc_id").values.tolist() == again.sort_values("doc_id").values.tolist()
    mixed = source_mix.mix_sources(frame, shards=8)
    assert mixed.columns == frame.columns
    copies = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    sized = got[got["size"] > 0]
    assert all(copies[i] * n == t for i, n, t in zip(sized.doc_id, sized["size"], sized.taken))
    assert source_mix.mix_report(docs).count() == len(ROWS) and source_mix.mix_report(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 90)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rng = np.random.default_rng(5)
    rows = [(i, np.round(rng.normal(size=6), 1).tolist()) for i in range(400)]
    bad = [(900, None), (920, [1.0, None, 0.0]), (940, [float("nan")] * 6), (960, [float("inf")] * 6), (980, []), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + rows[:3] + bad, "vec_id long, embedding array<double>")
    own = vector_search.scaled_vectors(frame)
    got = vector_search.top_products(own, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), 7).collect()
    all_ = [(i, [math.floor(64 * x) for x in v]) for i, v in rows + rows[:3] + bad[-1:]]
    want = Counter()
    for a, (i, v) in enumerate(all_):
        if i is not None and i % 20 == 0:
            best = sorted((-sum(x * y for x, y in zip(v, w)), j is None, j or 0) for b, (j, w) in enumerate(all_) if b != a)[:7]
            want.update((i, rank + 1, None if n else j, -s) for rank, (s, n, j) in enumerate(best))
    assert Counter(tuple(r) for r in got) == want
    assert vector_search.top_products(own.limit(0), F.lit(True)).count() == 0


def test_votes_tell_held_out_junk(spark, none):
    def text(good):
        return prose(R.randint(20, 90)) if good else " ".join(w + R.choice(("%%%", "$$$")) for w in prose(R.randint(20, 90)).split())
    rows = [(i, text(i % 3 > 0), "a", "clash", 1) for i in range(300)] + [(900, None, None, None, 1), (901, "", "a", None, 1)]
    docs = spark.createDataFrame(rows, DDL)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(150, None), (None, 1), (3, 1)], "doc_id long, label int")
    voters = quality_votes.train(docs, labels, sample=100, dimensions=8)
    got = {r.doc_id: r.score for r in quality_votes.score_quality(docs, voters).collect()}
    assert sum((got[i] >= 0.5) == (i % 3 > 0) for i in range(150, 300)) >= 147
    assert 0 <= got[900] == got[901] <= 1
    assert quality_votes.score_quality(none, voters).count() == 0
