"""The archive of logs by hour: late rows, reruns and copies."""

from __future__ import annotations

from pathlib import Path

from builders import request, requests_df

from queuelens.sources.archive import archive_logs, read_archive

HOUR_MS = 3_600_000


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder, "requests").rglob("*.parquet")}


def listed(df):
    return {(r["table_name"], r["hour"].hour): (r["rows"], r["copies"], r["ids"]) for r in df.collect()}


def test_archive_adds_only_what_it_lacks(spark, tmp_dir):
    first = [request("a"), request("a"), request("b", extra=None), request("b", extra="{}"), request("c", HOUR_MS)]
    late = request("late", 5, log_ms=9 * HOUR_MS)

    def archive(rows, folder=tmp_dir):
        return listed(archive_logs({"requests": (requests_df(spark, rows), "submitted_at")}, folder))

    assert archive(first) == {("requests", 9): (3, 1, 2), ("requests", 10): (1, 0, 1)}
    before = files(tmp_dir)
    assert archive(first) == {("requests", 9): (3, 1, 2), ("requests", 10): (1, 0, 1)}
    assert files(tmp_dir) == before

    # The whole log again with a late row, or the late row alone: only its hour gets a file.
    assert archive([late]) == {("requests", 9): (4, 1, 3), ("requests", 10): (1, 0, 1)}
    assert archive([*first, late]) == {("requests", 9): (4, 1, 3), ("requests", 10): (1, 0, 1)}
    after = files(tmp_dir)
    assert before.items() <= after.items()
    assert {p.parent.name for p in after.keys() - before.keys()} == {"event_hour=9"}

    # Values are unchanged, and archiving the archive finds no copies.
    like = requests_df(spark, first)
    held = read_archive(like, f"{tmp_dir}/requests").select(*like.columns)
    assert sorted(map(str, held.collect())) == sorted(map(str, requests_df(spark, [*first[1:], late]).collect()))
    again = archive_logs({"requests": (held, "submitted_at")}, f"{tmp_dir}/again")
    assert listed(again) == {("requests", 9): (4, 0, 3), ("requests", 10): (1, 0, 1)}
