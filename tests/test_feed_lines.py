"""Feed lines by hand: each reason, and streams whose result does not depend on the batches.

All posts and accounts here are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ticksift.schemas import ACCOUNTS, FEED_LINES, LISTING, POLLED_STATUS, TWEETS
from ticksift.sources.feed import parse_feed_lines
from ticksift.sources.store import SnapshotStore
from ticksift.streaming.common import table_stream
from ticksift.streaming.jobs import run_stream_collect, run_stream_register_authors

NOON = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)


def post(id=1, user=7, **fields):
    record = {"id": id, "id_str": str(id), "text": "up $ABC", "created_at": "Tue Jan 30 03:04:05 +0000 2024",
              "lang": "en", "user": {"id": user, "id_str": str(user), "screen_name": f"u{user}"},
              "entities": {"hashtags": [], "symbols": [{"text": "abc"}], "user_mentions": [], "urls": []}}
    return record | fields


GOOD = json.dumps(post())
LINES = [
    (GOOD, "ok"),
    (json.dumps(post(text=None, extra=[1, {"a": 2}])), "ok"),
    ('{"id": 9007199254740993, "id_str": "9007199254740993", "user": {"id": 1}}', "ok"),
    # A field name twice, and an extra field that is nested very deeply.
    ('{"id": 1, "id": 2, "id_str": "2", "user": {"id": 1}, "x": 1, "x": {"y": 1, "y": 2}}', "ok"),
    (GOOD[:-1] + ', "deep": ' + "[" * 1200 + "]" * 1200 + "}", "ok"),
    (GOOD[:-1] + ', "text": {"a": 1, "a": 2}}', "bad_type"), (GOOD + '] {"a": 1}', "not_json"), ('[{"a": 1, "a": 2}]', "not_object"),
    (json.dumps(post(favorite_count="5")), "bad_type"), (" \t" + GOOD + " \n", "ok"), ("5", "not_object"),
    ("", "not_json"), ("Exceeded connection limit", "not_json"), (GOOD[:-5], "not_json"),
    (GOOD + " trailing", "not_json"), (GOOD + GOOD, "not_json"), (GOOD + "," + GOOD, "not_json"),
    ("null", "not_object"), ("[]", "not_object"), (f"[{GOOD}]", "not_object"), ('"text"', "not_object"),
    (json.dumps(post(id="1")), "bad_type"), (json.dumps(post(id_str=1)), "bad_type"),
    (json.dumps(post(text=5)), "bad_type"), (json.dumps(post(text={"a": "b"})), "bad_type"),
    (json.dumps(post(entities={"symbols": [{"text": 5}]})), "bad_type"),
    ("{}", "missing_field"), (json.dumps(post() | {"user": None}), "missing_field"),
    (json.dumps({k: v for k, v in post().items() if k != "id"}), "missing_field"),
]

def test_each_line_gets_its_reason(spark):
    lines = spark.createDataFrame([(i, NOON, line) for i, (line, _) in enumerate(LINES)], FEED_LINES)
    got = {r.line_id: r.reason for r in parse_feed_lines(lines).select("line_id", "reason").collect()}
    assert [(line, got[i]) for i, (line, _) in enumerate(LINES)] == LINES


@pytest.fixture()
def listing(spark):
    return spark.createDataFrame([(0, "ABC", "A", "ORDINARY FULLY PAID", "X")], LISTING)


def _files(frames, folder):
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(f"{folder}/slice={i}")
    return f"{folder}/slice=*"


def test_collected_feed_does_not_depend_on_batches(spark, listing, tmp_path):
    long_name = {"id": 4, "id_str": "4", "screen_name": "u4", "location": "x" * 300}
    posts = [post(1, lang="de"), post(1, text="first"), post(1, text="second"), post(2, text="RT @a: b"),
             post(3, user=8), post(4) | {"user": long_name}, post(5, user=9),
             post(6, created_at="Wed Jan 31 03:04:05 +0000 2024")]
    lines = [(i, NOON, json.dumps(p)) for i, p in enumerate(posts)] + [(99, NOON, "oops")]
    frame = spark.createDataFrame(lines, FEED_LINES)
    stored = spark.createDataFrame([(5,) + (None,) * (len(TWEETS) - 1)], TWEETS)
    accounts = spark.createDataFrame([], ACCOUNTS)
    one = _files([frame], tmp_path / "in1")
    many = _files([frame.filter(f"line_id % 100 BETWEEN {i} AND {i + 1}") for i in (0, 2, 4, 6)]
                  + [frame.filter("line_id = 99")], tmp_path / "in2")
    for name, source in (("one", one), ("many", many)):
        out = str(tmp_path / name)
        for _ in range(2):  # the second run finds nothing new
            got = run_stream_collect(spark, table_stream(spark, source, FEED_LINES, 1), listing, stored, accounts, out)
        assert sorted((r.tweet_id, r.tweet_text_short) for r in got.collect()) == [(1, "first"), (3, "up $ABC")]
        store = SnapshotStore(spark, out)
        assert sorted(r.user_id for r in store.read_parts("accounts_added", ACCOUNTS).collect()) == [7, 8, 9]
        assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["not_json"]


def test_page_limit_reports_what_it_cuts(spark, listing, tmp_path):
    lines = [(i, NOON, json.dumps(post(i))) for i in range(1, 6)]
    source = _files([spark.createDataFrame(lines, FEED_LINES)], tmp_path / "in")
    out = str(tmp_path / "out")
    got = run_stream_collect(spark, table_stream(spark, source, FEED_LINES), listing, spark.createDataFrame([], TWEETS),
                             spark.createDataFrame([], ACCOUNTS), out, n=2)
    assert sorted(r.tweet_id for r in got.collect()) == [4, 5]
    assert [(r.term, r.posts) for r in spark.read.parquet(f"{out}/cut").collect()] == [("$ABC", 3)]


def test_author_stays_registered_when_a_later_poll_differs(spark, listing, tmp_path):
    lines = spark.createDataFrame([(i, NOON, json.dumps(p)) for i, p in enumerate([post(), post(lang="de")])], FEED_LINES)
    polls = parse_feed_lines(lines).select("line_id", "post.*", F.lit(NOON).alias("polled_at"))
    for name, parts in (("one", ["true"]), ("two", ["line_id = 0", "line_id = 1"]), ("back", ["line_id = 1", "line_id = 0"])):
        source = _files([polls.filter(p).drop("line_id") for p in parts], tmp_path / name)
        got = run_stream_register_authors(spark, table_stream(spark, source, POLLED_STATUS, 1), listing,
                                          spark.createDataFrame([], ACCOUNTS), str(tmp_path / f"{name}-out"))
        assert [r.user_id for r in got.collect()] == [7]
