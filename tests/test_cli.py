"""The command-line runner resolves a job by name, passes options and writes the result."""

from __future__ import annotations

import os

from dealflow.__main__ import main


def test_runs_job_with_options(spark, small, tmp_folder):
    out = os.path.join(tmp_folder, "top")
    main(["plans.text.top_words", small, "--option", "k=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert rows[0]["count"] >= rows[1]["count"] >= rows[2]["count"]


def test_text_jobs_take_a_text_file(spark, tmp_folder):
    copy, links, out = (f"{tmp_folder}/{name}" for name in ("copy.txt", "links.txt", "out"))
    with open(copy, "w") as file:
        file.write("two of the lines\none of the lines\nlast\n")
    with open(links, "w") as file:
        file.write("a,b\nb,a\n")
    jobs = {
        "text.word_count": ([f"text_path={copy}"], 6),
        "text.sorted_word_count": ([f"text_path={copy}"], 6),
        "text.filter_count": ([f"text_path={copy}", "phrase=of the"], 1),
        "links.edge_file_pagerank": ([f"text_path={links}"], 2),
    }
    for job, (options, rows) in jobs.items():
        main([f"plans.{job}", *(part for option in options for part in ("--option", option)), "--out", f"{out}/{job}"])
        assert spark.read.parquet(f"{out}/{job}").count() == rows
    assert spark.read.parquet(f"{out}/text.filter_count").first()["matching_lines"] == 2
