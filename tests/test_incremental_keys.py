"""Incremental key assignment: a run over part of the feed, then over all of it."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq

from relframe.plans import jobs


def _root_with_feed(source: str, target: str, feed) -> str:
    os.makedirs(target, exist_ok=True)
    shutil.copy(os.path.join(source, "post.parquet"), os.path.join(target, "post.parquet"))
    pq.write_table(feed, os.path.join(target, "post_save.parquet"))
    return target


def test_second_run_continues_from_the_mark(spark, odd, scratch):
    feed = pq.read_table(os.path.join(odd, "post_save.parquet"))
    days = sorted({d.date() for d in feed.column("saved_at").to_pylist()})
    cut = days[len(days) // 2]
    early = feed.filter(pc.less(pc.cast(feed.column("saved_at"), "date32"), cut))
    partial = _root_with_feed(odd, os.path.join(scratch, "partial"), early)
    full = _root_with_feed(odd, os.path.join(scratch, "full"), feed)
    state = os.path.join(scratch, "state")
    first = {r["save_id"]: r["post_id"] for r in
             jobs.assign_post_keys_incrementally(spark, partial, state).collect()}
    resumed = {r["save_id"]: r["post_id"] for r in
               jobs.assign_post_keys_incrementally(spark, full, state).collect()}
    one_pass = {r["save_id"]: r["post_id"] for r in
                jobs.assign_post_keys_incrementally(spark, full, os.path.join(scratch, "one")).collect()}
    assert resumed == one_pass
    assert all(resumed[k] == v for k, v in first.items())
    keys = sorted(resumed.values())
    assert keys == list(range(keys[0], keys[0] + len(keys)))
    rerun = {r["save_id"]: r["post_id"] for r in
             jobs.assign_post_keys_incrementally(spark, full, state).collect()}
    assert rerun == one_pass


def test_late_saves_and_a_half_finished_day_get_keys(spark, sf0001, scratch):
    feed = pq.read_table(os.path.join(sf0001, "post_save.parquet"))
    # The first run sees half of the feed, cut within a day, without every seventh save.
    half = len(feed) // 2
    early = feed.take([i for i in range(half) if i % 7])
    state = os.path.join(scratch, "state")
    first = {r.save_id: r.post_id for r in jobs.assign_post_keys_incrementally(
        spark, _root_with_feed(sf0001, os.path.join(scratch, "early"), early), state).collect()}
    every = jobs.assign_post_keys_incrementally(
        spark, _root_with_feed(sf0001, os.path.join(scratch, "all"), feed), state).collect()
    inserts = {r["save_id"] for r in feed.to_pylist() if r["post_id"] is None}
    assert sorted(r.save_id for r in every) == sorted(inserts)
    keys = sorted(r.post_id for r in every)
    assert keys == list(range(keys[0], keys[0] + len(keys)))
    assert all({r.save_id: r.post_id for r in every}[k] == v for k, v in first.items())
