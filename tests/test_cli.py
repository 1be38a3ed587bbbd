"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from relframe.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    jobs = available_jobs()
    assert {"order_totals", "post_tags", "apply_post_saves", "stream_post_saves"} <= set(jobs)
    assert "insert_posts_with_keys" not in jobs
    assert main(["--list"]) == 0
    assert "order_totals" in capsys.readouterr().out


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "sales")
    assert main(["category_sales", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
