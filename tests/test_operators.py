"""Operator rules on small made-up inputs: ordering, merges, scoring states, checks."""

from datetime import datetime, timezone

from ticksift.operators import listing as L
from ticksift.operators import scores as SC
from ticksift.operators.ordering import dense_position
from ticksift.schemas import ACCOUNTS, LISTING, SCORE_ATTEMPT, TWEETS

UTC = timezone.utc


def test_dense_position_matches_global_numbering_across_blocks(spark):
    # Sparse, unordered source rows spread over many small blocks.
    rows = [(v,) for v in [900, 3, 17, 250, 4, 5, 1000, 64, 65, 66]]
    df = spark.createDataFrame(rows, "source_row long")
    got = dense_position(df, "source_row", block=8).orderBy("source_row").collect()
    assert [r.position for r in got] == list(range(len(rows)))
    assert [r.source_row for r in got] == sorted(v for (v,) in rows)


def test_listing_rules(spark):
    rows = [(0, "AAB", "RED LTD", "ORDINARY FULLY PAID", "AU1"),
            (1, "AAC", "RED LTD", "ORDINARY FULLY PAID", None),      # null only in isin
            (2, "AAD", "BLUE LTD", "ordinary fully paid", "AU3"),     # lower case
            (3, "AAE", "BLUE LTD", "ORDINARY FULLY PAID ", "AU4"),    # trailing space
            (5, "360", "", "ORDINARY FULLY PAID", "AU5"),             # '' is not null
            (9, "NAN", "RED LTD", "ORDINARY FULLY PAID", "AU6")]
    listing = spark.createDataFrame(rows, LISTING)
    tickers = L.build_tickers(listing).orderBy("position").collect()
    assert [(t.position, t.source_row, t.cashtags) for t in tickers] == [
        (0, 0, "$AAB"), (1, 5, "$360"), (2, 9, "$NAN")]
    firsts = L.dedupe_companies(L.reindex(listing)).collect()
    assert sorted((r.company_name, r.source_row) for r in firsts) == [("", 5), ("RED LTD", 0)]


def _tweet(tid, user, text="hello", rt=0):
    row = {f.name: None for f in TWEETS.fields}
    row.update(tweet_id=tid, tweet_text_short=text, user_id=user, retweet_count=rt,
               hashtags=[], cashtags=[])
    return tuple(row[f.name] for f in TWEETS.fields)


def _account(uid, id_str=None, **scores):
    row = {f.name: None for f in ACCOUNTS.fields}
    row.update(user_id=uid, id_str=id_str, **scores)
    return tuple(row[f.name] for f in ACCOUNTS.fields)


def _response(uid, base):
    leaves = {leaf: base + i / 100 for i, leaf in enumerate(
        ["astroturf", "fake_follower", "financial", "other", "overall", "self_declared", "spammer"])}
    return {"user": {"majority_lang": "en", "user_data": {"id_str": str(uid), "screen_name": f"u{uid}"}},
            "cap": {"english": base, "universal": base / 2},
            "display_scores": {"english": leaves, "universal": leaves},
            "raw_scores": {"english": leaves, "universal": leaves}}


def test_scoring_touches_pending_accounts_only(spark):
    t0 = datetime(2024, 2, 1, tzinfo=UTC)
    t1 = datetime(2024, 2, 2, tzinfo=UTC)
    accounts = spark.createDataFrame([_account(1), _account(2, "2"), _account(3, "suspended"),
                                      _account(4), _account(5)], ACCOUNTS)
    # Made-up scoring calls: a success, calls for finished and unknown accounts,
    # an error, and a response without an account id.
    attempts = spark.createDataFrame([
        (1, t0, None, _response(1, 0.25)), (1, t1, "later error", None),
        (2, t0, None, _response(2, 0.5)), (3, t0, None, _response(3, 0.5)),
        (4, t0, "  User has been suspended.  ", None), (9, t0, None, _response(9, 0.5)),
        (5, t0, None, {"user": {"majority_lang": "en", "user_data": {"id_str": None}}})],
        SCORE_ATTEMPT)
    out = {r.user_id: r for r in SC.score_accounts(accounts, attempts).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert out[1].id_str == "1" and out[1].cap_english == 0.25 and out[1].raw_eng_spammer == 0.31
    assert out[1].date_updated_unix == int(t0.timestamp())
    assert out[2].id_str == "2" and out[2].cap_english is None
    assert out[3].id_str == "suspended"
    assert out[4].id_str == "suspended" and out[4].date_updated_iso is None
    assert out[5].id_str is None
    progress = SC.skip_scanned(attempts, accounts).collect()
    assert sorted(r.user_id for r in progress) == [1, 4, 5]
    sample = SC.sample_pending(accounts, n=50, seed=3).collect()
    assert sorted(r.user_id for r in sample) == [1, 4, 5]
