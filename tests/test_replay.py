"""The day-by-day replay of the save feed against a plain Python replay."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from relframe.plans import jobs

FIELDS = ["post_title", "post_content", "category_id"]


def python_replay(root: str):
    posts = {r["post_id"]: dict(r) for r in pq.read_table(os.path.join(root, "post.parquet")).to_pylist()}
    cats = {r["category_id"] for r in pq.read_table(os.path.join(root, "blog_category.parquet")).to_pylist()
            if r["category_id"] is not None}
    feed = {}
    for r in pq.read_table(os.path.join(root, "post_save.parquet")).to_pylist():
        feed.setdefault(r["save_id"], r)
    ordered = sorted(feed.values(), key=lambda r: (r["saved_at"], r["save_id"]))
    mark = max(posts)
    report, tables = {}, {}
    for day in sorted({r["saved_at"].date() for r in ordered}):
        as_of = int((dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
                     - dt.datetime(1970, 1, 1)).total_seconds())
        known, new, touched = set(posts), {}, set()
        counts = dict(saves=0, inserted=0, ignored=0, rejected=0)
        for s in (r for r in ordered if r["saved_at"].date() == day):
            counts["saves"] += 1
            named = s["set_fields"]
            if "category_id" in named and s["category_id"] is not None and s["category_id"] not in cats:
                counts["rejected"] += 1
            elif s["post_id"] is None:
                mark += 1
                new[mark] = {"post_id": mark, **{f: (s[f] if f in named else None) for f in FIELDS},
                             "post_created": as_of, "post_updated": None}
                counts["inserted"] += 1
            elif s["post_id"] in known:
                for f in named:
                    posts[s["post_id"]][f] = s[f]
                touched.add(s["post_id"])
            else:
                counts["ignored"] += 1
        for pid in touched:
            posts[pid]["post_updated"] = as_of
        posts.update(new)
        report[day] = (counts["saves"], counts["inserted"], len(touched), counts["ignored"],
                       counts["rejected"])
        tables[day] = {k: dict(v) for k, v in posts.items()}
    return report, tables


def test_replay_matches_python(spark, sf0001, scratch):
    expected_report, expected_posts = python_replay(sf0001)
    out = os.path.join(scratch, "replay")
    got = jobs.replay_post_saves_daily(spark, sf0001, out)
    report = {r["day"]: (r["saves"], r["inserted"], r["updated"], r["ignored"], r["rejected"])
              for r in got.collect()}
    assert report == expected_report
    for day, posts in expected_posts.items():
        table = jobs.replayed_table(spark, out, day).collect()
        assert {r["post_id"]: r.asDict() for r in table} == posts, day
    again = jobs.replay_post_saves_daily(spark, sf0001, out)
    assert sorted(again.collect()) == sorted(got.collect())


def test_replay_goes_on_with_new_days_and_late_saves(spark, sf0001, scratch, monkeypatch):
    feed = pq.read_table(os.path.join(sf0001, "post_save.parquet"))
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    for table in ("post", "blog_category"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), root)
    saves_path = os.path.join(root, "post_save.parquet")
    # At first a third of the feed is there, and one save of an early day comes late.
    pq.write_table(feed.take([i for i in range(len(feed) // 3) if i != len(feed) // 6]), saves_path)
    out = os.path.join(scratch, "grown")
    before = jobs.replay_post_saves_daily(spark, root, out).count()
    pq.write_table(feed, saves_path)

    steps = []
    once = jobs.attempts.once

    def stop_after_three(spark, base, write):
        if len(steps) == 3:
            raise RuntimeError("stopped")
        steps.append(base)
        return once(spark, base, write)

    monkeypatch.setattr(jobs.attempts, "once", stop_after_three)
    with pytest.raises(RuntimeError):
        jobs.replay_post_saves_daily(spark, root, out)
    monkeypatch.setattr(jobs.attempts, "once", once)
    grown = jobs.replay_post_saves_daily(spark, root, out)
    expected_report, expected_posts = python_replay(root)
    assert len(expected_report) > before
    assert {r["day"]: tuple(r)[1:] for r in grown.collect()} == {
        d: v for d, v in expected_report.items()}
    for day in (min(expected_posts), max(expected_posts)):
        table = jobs.replayed_table(spark, out, day).collect()
        assert {r["post_id"]: r.asDict() for r in table} == expected_posts[day]
