"""Every corpus operation on small made-up rows, odd ones included, against a plain version of its rule."""

import base64
import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ticksift.llm import (ans, cleaning, mixing, neighbours, packing, quality, repeats, sharding, simhash, tokens,
                          warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The old mill stood by the river, and nobody had turned its wheel for years. "

# Made-up texts: null, empty, blank, one word, repeated rows, long, not ASCII, symbols and menus.
TEXTS = [None, "", " \n\t ", "word", PROSE * 1, PROSE * 1, PROSE + "Then the rain came, and the wheel began to move once more.",
         "é à 日本 語 テスト. " * 3, "Home | News | About | Contact | Help | Shop | More | Login | Terms | Jobs",
         "\n".join(f"Line {i} tells of day {i * i}, when little happened." for i in range(400)),
         "It's 25 o'clock <|endoftext|> now, isn't it?\n\n\n  Yes!!  " + PROSE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("b", "a", None)[i % 3], i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def test_cleaning(docs, empty):
    out = {r.row.doc_id: r for r in cleaning.clean_lines(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        full = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (out[i].n_words, out[i].word_chars, out[i].n_dup_lines, out[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(full) - len(set(full)), len(again))
        assert out[i].row.kept == i  # a column of the same name stays apart
    assert out[4].kept and out[6].kept and not out[0].kept and not out[8].kept
    assert out[4].clean_text == TEXTS[4] and out[8].clean_text == ""
    assert cleaning.clean_lines(empty).count() == 0


def test_near_duplicates(spark, docs, empty):
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert out[0].fingerprint == "0" * 16 and {out[i].component_id for i in (0, 1, 2)} == {0}
    assert out[5].component_id == 4 and out[9].component_id == 9
    assert int(out[3].fingerprint, 16) == xxhash.xxh64_intdigest(b"word", 42)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket_size", [2, 1000])
@pytest.mark.parametrize("radius", [3, 4])
def test_close_prints_connect_all_pairs(spark, radius, bucket_size):
    rng = np.random.default_rng(radius)
    values = {int(v) for v in rng.integers(0, 1 << 62, 6)}
    for v in list(values) * 5:
        for bit in rng.choice(62, rng.integers(1, 6), replace=False):
            v ^= 1 << int(bit)
        values.add(v)
    values = sorted(values)

    def groups(links):
        root = {v: v for v in values}
        for a, b in links:
            old, new = root[a], root[b]
            root = {v: new if r == old else r for v, r in root.items()}
        return {frozenset(v for v in values if root[v] == r) for r in root.values()}

    table = spark.createDataFrame([(v,) for v in values], "print long")
    found = [tuple(r) for r in simhash.close_prints(table, radius, bucket_size).collect()]
    assert groups(found) == groups((a, b) for a in values for b in values if (a ^ b).bit_count() <= radius)


def test_cut_repeats(docs, empty):
    length = 40
    data = [(text or "").encode() for text in TEXTS]
    seen = collections.Counter(x[k:k + length] for x in data for k in range(len(x) - length + 1))
    out = {r.row.doc_id: r for r in repeats.cut_repeats(docs, length=length, block_bytes=2000, bucket_bytes=3000).collect()}
    for i, x in enumerate(data):
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - length + 1):
            if seen[x[k:k + length]] > 1:
                gone[k:k + length] = True
        left = np.frombuffer(x, np.uint8)[~gone].tobytes()
        assert (out[i].n_removed, out[i].kept_sha256) == (gone.sum(), hashlib.sha256(left).hexdigest()), i
    assert repeats.cut_repeats(empty).count() == 0


def test_passages_of_short_words_are_cut(spark):
    # Made-up words: a passage of 51 in two texts, wrapped differently, and one of 50.
    own = lambda k, n: " ".join(f"{k}{i}" for i in range(n))
    long, short = own("a", 51), own("b", 50)
    texts = [f" {own('c', 9)} {long} {own('d', 9)}\n", f"{own('e', 9)}\n{long.replace(' ', chr(10), 7)}", f"{short} {own('f', 9)}",
             f"{own('g', 9)} {short}", "", None, " \n", "語" * 200 + " h", "i " + "語" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert left == {0: f" {own('c', 9)} {own('d', 9)}\n", 1: f"{own('e', 9)}\n", 2: texts[2], 3: texts[3], 4: "", 5: "", 6: " \n",
                    7: " h", 8: "i "}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_don_t_change_tokens(file):
    encoder = tokens.Encoder(tokens.read_tokenizer(tokens.tokenizer_path(file)))
    rng, letters = np.random.default_rng(3), list("ab'1 \n\t\r.,!;$*é 　ñΣ́日×")
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice(letters, rng.integers(1, 40))) for _ in range(500)]
    ids, before = encoder.encode(texts and tokens.pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[before[k]:before[k + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_skip_the_splitting(file):
    # Made-up words with every letter that counts as plain.
    encoder = tokens.Encoder(tokens.read_tokenizer(tokens.tokenizer_path(file)))
    text = " ".join(["Plain", "WORDS", "déjà", *(f"x{letter}y" for letter in tokens.LETTERS)])
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
    encoder.tokenizer = None  # only the merges are left
    assert encoder.encode(tokens.pa.array([text]))[0].tolist() == expected


def test_packing(docs, empty):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    encoder = tokens.Encoder(tokens.read_tokenizer(path))
    rows = packing.pack(docs.union(docs), path, window=64, shard_tokens=500).collect()
    sequences, found = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.doc_id].append((r.start, r.ids))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    for i, text in enumerate(TEXTS):
        ids = np.array(encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert sum(len(x) for _, x in found[i]) == 2 * 4 * len(ids)  # each row is there twice
        assert all(ids.tobytes()[4 * at:4 * at + len(x)] == x for at, x in found[i])
    assert packing.pack(empty, path).count() == 0


def test_token_files(spark, docs, empty, scratch):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    encoder, at = tokens.Encoder(tokens.read_tokenizer(path)), 0
    ans.write_ids(docs, f"{scratch}/ids", path)
    for r in ans.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = np.array(encoder.tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (at, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes())
        at += len(ids)
    ans.write_ids(empty, f"{scratch}/none", path)
    assert ans.read_ids(spark, f"{scratch}/none").count() == 0


def test_archives(spark, scratch):
    # Made-up pages: null and empty html, copies, and a payload that looks like a record.
    html = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", "\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", h, "") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    warc.write_archives(pages, f"{scratch}/warc")
    rows, first = warc.read_archives(spark, f"{scratch}/warc").orderBy("page_id").collect(), {}
    assert len(rows) == len(html)
    for r, h in zip(rows, html):
        data = (h or "").encode()
        holder = first.setdefault(data, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.refers_to == (None if holder == r.page_id else holder)
        assert r.payload == (data if holder == r.page_id else None)


def test_sharding(docs, empty):
    rows = sharding.assign_shards(docs, limit=1500).select("row.doc_id", "shard", F.octet_length("row.text").alias("n")).collect()
    sizes = collections.defaultdict(list)
    for r in rows:
        sizes[r.shard].append(r.n or 0)
    assert len(rows) == len(TEXTS) and all(sum(n) <= 1500 or len([x for x in n if x]) == 1 for n in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(empty).count() == 0


def test_written_shards(spark, docs, tmp_path):
    """Columns that the writer uses itself stay as they are; null texts count no bytes; an empty table gives no rows."""
    for name, table in (("some", docs.withColumn("shard", F.lit("own")).withColumn("row", F.lit(1))), ("none", docs.limit(0))):
        folder = str(tmp_path / name)
        table.write.parquet(f"{folder}/documents.parquet")
        found = {r.doc_id: r.n_bytes for r in sharding.sharded_documents(spark, folder).collect()}
        assert found == ({i: len((t or "").encode()) for i, t in enumerate(TEXTS)} if name == "some" else {})
    sharding.write_shards(docs.withColumn("shard", F.lit("own")), f"{tmp_path}/out", limit=1500)
    rows = spark.read.parquet(f"{tmp_path}/out")
    assert {r.row.shard for r in rows.collect()} == {"own"} and rows.count() == len(TEXTS)


def test_stages_keep_columns_of_any_name(spark):
    # Made-up texts, with columns named as those that the stages use themselves.
    rows = [(i, " ".join(f"{k}{n}" for n in range(30)) + ".", i, i, i, i, i) for i, k in enumerate("abcd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, copies int, row_key int, `a.b` int, row int").withColumn("source", F.lit("s"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, "")
            assert out.columns == docs.columns, name
            found = sorted(tuple(r)[2:7] for r in out.collect())
            assert found == ([(i,) * 5 for i in range(4)] if table is docs else []), name


def test_mixing(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.taken == r.size * r.copies and r.copies <= 3 for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.shared_targets([10, 100, 100], [3, 1, 1], 3) == [30.0, 90.0, 90.0]


def test_stages_keep_rows_with_null_and_repeated_ids(spark):
    # Made-up texts: different ones under null and repeated ids, and a copy of one whose id another text has.
    texts = [" ".join(f"{k}{i}" for i in range(30)) for k in "abcdefg"]
    rows = list(zip([None, None, 1, 1, 2, 2, 3], texts)) + [(1, texts[6]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [*rows[:6], (1, texts[6])]
    by_text = lambda found: sorted(found, key=lambda row: row[1])
    assert by_text((r.doc_id, r.text) for r in kept.collect()) == by_text(expected)
    mixed = corpus_pipeline.source_mix(spark, kept, "")
    assert by_text((r.doc_id, r.text) for r in mixed.collect()) == by_text(expected)


def test_budget_is_fitted_exactly():
    rng = np.random.default_rng(5)
    for _ in range(500):
        size = rng.integers(1, 6)
        lengths, counts = rng.choice(np.arange(1, 60), size, replace=False), rng.integers(1, 5, size)
        budget = int(rng.integers(0, (lengths * counts).sum() + 5))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist()):
            sums = {x + length * n for x in sums for n in range(count + 1)}
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert (taken * lengths).sum() == max(x for x in sums if x <= budget)


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).tolist() for _ in range(600)]
    vectors[10:20] = [vectors[0]] * 10
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits, matrix = [], np.array(vectors)
    for q in range(0, 600, 20):
        scores = matrix @ matrix[q]
        best = [v for v in np.lexsort((np.arange(600), -scores.round(9))) if v != q][:20]
        hits.append(len(set(best) & set(found[q])) / 20)
    assert set(found) == set(range(0, 600, 20)) and np.mean(hits) >= 0.9
    assert neighbours.nearest(table.filter("vec_id >= 600"), F.lit(True)).count() == 0


@pytest.mark.parametrize("group", [1, 4])
def test_neighbours_in_many_lists(spark, monkeypatch, group):
    """Vectors without any order, or in groups of four near a point, with lists of about four; a third are copies of one."""
    monkeypatch.setattr(neighbours, "LIST_ROWS", 4)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(6000 // group, 48)), group, axis=0) + rng.normal(size=(6000, 48)) * 1e-4
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[4000:] = vectors[0]
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = []
    for q in range(0, 6000, 50):
        best = [v for v in np.lexsort((np.arange(6000), -(vectors @ vectors[q]).round(9))) if v != q][:20]
        hits.append(len(set(best) & set(found[q])) / 20)
    assert all(len(found[q]) == 20 for q in range(0, 6000, 50))
    assert np.mean(hits[:80]) >= 0.9 and min(hits[80:]) == 1


def test_quality_scores(spark, docs):
    # Made-up rows: prose with label 1, one word over and over with label 0.
    rows = [(i, f"Day {i} was calm, and the {i} boats stayed in. " * 3 if i % 2 else f"buy{i} " * 30) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(table, labels).filter("held_out").collect()
    assert len(scored) > 30 and np.mean([r.predicted == r.doc_id % 2 for r in scored]) > 0.95
    unlabelled = quality.score_quality(docs, labels.filter("doc_id < 0")).collect()
    assert len(unlabelled) == len(TEXTS) and {r.score for r in unlabelled} == {0.5}
