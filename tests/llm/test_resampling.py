"""The draw towards a target against a plain version, on made-up texts with odd rows."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from ticksift.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def features(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % buckets for run in runs], len(words)


@pytest.mark.parametrize("longest, buckets", [(1, 50), (3, 300)])
def test_resample_equals_plain_version(spark, monkeypatch, longest, buckets):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 4)  # many segments
    monkeypatch.setattr(resampling, "SLICE", 500)
    rng = np.random.default_rng(longest)
    words = ["Mill", "rIver", "ÉTÉ", "café", "x2", "日本", "wheel", "a_b", "rain", "[old]"]
    texts = [" ".join(rng.choice(words, rng.integers(0, 12))) for _ in range(300)] + [None, "", " \n", "mill " * 30_000]
    rows = [(i, text) for i, text in enumerate(texts)] + [(7, texts[7]), (7, texts[7])]
    target = ["river river rain", "MILL x2", None, ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS segment", "2 AS rank", "3 AS `a.b`")
    out = resampling.resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                              percent=40, least_words=3, longest=longest, buckets=buckets).collect()

    corpus, wanted = (collections.Counter(k for text in table for k in features(text, longest, buckets)[0])
                      for table in ([text for _, text in rows], target))
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * (corpus.total() + buckets) / ((corpus[k] + 1) * (wanted.total() + buckets))))
            for k in range(buckets)]
    expected = []
    for i, text in rows:
        found, n_words = features(text, longest, buckets)
        weight = sum(gain[k] for k in found)
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), n_words])
    able = sorted((row for row in expected if row[4] >= 3), key=lambda row: (-row[3], row[0]))
    ranks = {id(row): k + 1 for k, row in enumerate(able[:len(able) * 40 // 100])}
    assert sorted(map(tuple, out), key=str) == sorted(((*row[:4], ranks.get(id(row))) for row in expected), key=str)


def test_resample_edges(spark):
    docs = spark.createDataFrame([(None, "one two three"), (1, "one two three"), (2, None)], "doc_id long, text string")
    none = docs.filter("doc_id > 5")
    out = {r.doc_id: r for r in resampling.resample(docs, none, percent=100, least_words=1).collect()}
    assert sorted([out[None].rank, out[1].rank]) == [1, 2] and out[2].rank is None and out[2].weight == 0
    assert resampling.resample(none, docs).count() == 0


def test_no_segment_is_twice_its_share(spark):
    """Ranks are exact and segments even, also where a third of the rows have one score."""
    rng = np.random.default_rng(9)
    scores = np.where(rng.random(5000) < 0.3, 5, rng.integers(0, 1000, 5000))
    table = spark.createDataFrame([(i, int(s)) for i, s in enumerate(scores)], "doc_id long, score long").repartition(6)
    ranks = {r.doc_id: r["rank"] for r in resampling.highest(table, 2000).collect()}
    order = np.lexsort((np.arange(5000), -scores))
    assert [ranks[i] for i in order.tolist()] == [*range(1, 2001), *[None] * 3000]
