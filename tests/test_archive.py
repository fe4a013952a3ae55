"""Archives of JSON files, with records and broken lines made up for the test."""

import json

from ticksift.plans.archive import load_archive
from ticksift.sources.store import SnapshotStore


def test_archive_keeps_origins_and_sets_bad_lines_aside(spark, tmp_path):
    big = (1 << 53) + 1
    post = {"id": big, "id_str": str(big), "text": "made up", "user": {"id": 7}, "not_in_layout": [1]}
    attempt = {"user_id": big, "requested_at": "2024-02-01T10:00:00.123456Z", "error": "User not found."}
    files = {
        "kind=posts/day=2024-01-01/a.json": [json.dumps(post), json.dumps(post), '{"id": 1', json.dumps(post | {"id": "1"})],
        "kind=posts/day=2024-01-01/b.json": [json.dumps(post | {"id": 2})],
        "kind=posts/day=2024-01-02/a.json": ["null"],
        "kind=attempts/day=2024-02-01/a.json": [json.dumps(attempt), json.dumps(attempt | {"error": 5}), '{"error": null}', "[]"],
    }
    for name, lines in files.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    store = SnapshotStore(spark, str(tmp_path / "tables"))
    counts = {(r.kind, str(r.day)): (r.records, r.bad, r.ids) for r in load_archive(spark, str(tmp_path / "archive"), store).collect()}
    assert counts == {("posts", "2024-01-01"): (3, 2, 2), ("posts", "2024-01-02"): (0, 1, 0), ("attempts", "2024-02-01"): (1, 3, 1)}

    posts = spark.read.parquet(store.path("posts", 0)).collect()
    assert sorted((r.id, r.file[-6:]) for r in posts) == [(2, "b.json"), (big, "a.json"), (big, "a.json")]
    (kept,) = spark.read.parquet(store.path("attempts", 0)).collect()
    assert kept.user_id == big and kept.requested_at.microsecond == 123456 and kept.error == "User not found."
    bad = spark.read.parquet(store.path("quarantine", 0)).collect()
    assert sorted((r.kind, r.line, r.reason) for r in bad) == sorted([
        ("posts", '{"id": 1', "not_json"), ("posts", json.dumps(post | {"id": "1"}), "bad_type"), ("posts", "null", "not_object"),
        ("attempts", json.dumps(attempt | {"error": 5}), "bad_type"), ("attempts", '{"error": null}', "missing_field"),
        ("attempts", "[]", "not_object")])
