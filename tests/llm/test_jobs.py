"""Tests for behaviour shared by all jobs."""

import subprocess
import sys
from pathlib import Path

import pytest

from redeemark.llm import jobs
from tests.llm.corpora import read_rows

ROW_PRESERVING_JOBS = {
    jobs.document_languages: "documents",
    jobs.page_texts: "pages",
    jobs.document_toxicity: "documents",
}
OTHER_JOBS = [
    jobs.repeated_passages,
    jobs.document_quality,
    jobs.packed_documents,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.url_verdicts,
    jobs.benchmark_like_sample,
    jobs.repeated_word_windows,
    jobs.token_alignments,
]


@pytest.mark.parametrize("job", [*ROW_PRESERVING_JOBS, *OTHER_JOBS])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("job", ROW_PRESERVING_JOBS)
def test_returns_non_null_result_for_every_edge_case_row(spark, odd_corpus, job):
    rows = job(spark, odd_corpus).drop("url").collect()
    expected_ids = [row[0] for row in read_rows(odd_corpus, ROW_PRESERVING_JOBS[job])]
    assert sorted((row[0] for row in rows), key=str) == sorted(expected_ids, key=str)
    assert all(value is not None for row in rows for value in row[1:])


def test_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    script = f"""
import sys
sys.path.append({str(Path(jobs.__file__).parents[2])!r})
from redeemark.llm import jobs, substrings, tables
from redeemark.session import build_session, single_machine_settings
spark = build_session(settings=single_machine_settings(2, "2g"))
for job in (jobs.document_toxicity, jobs.benchmark_overlap, jobs.token_alignments):
    assert job(spark, {small_dir!r}).collect()
assert substrings.with_repeated_words(tables.corpus_table(spark, {small_dir!r}, "documents"), 20, 100).collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
