"""Tests that task retries do not change job results. Needs a dedicated SparkSession, so it runs in a subprocess."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from sluicebox.llm import jobs
from sluicebox.llm.collocations import frequent_phrases
from sluicebox.llm.exact_dedup import duplicate_groups
from sluicebox.llm.token_files import read_token_files, write_token_files
from sluicebox.session import build_session
from tests.llm.corpora import count_rows, documents, generate_text


def fails_once(batches):
    """Yield batches unchanged, but fail each task's first attempt after it emits its first batch."""
    for batch in batches:
        yield batch
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed by the test")


def assert_results_match(output_dir: str) -> None:
    spark = build_session(
        settings={"spark.master": "local[2, 2]", "spark.sql.shuffle.partitions": "2"}
    )
    spark.sparkContext.setLogLevel("OFF")
    baseline_df = documents(
        spark, [(i, generate_text(i % 25, 60), "aa", "web") for i in range(40)]
    )
    results = []
    for name, docs in {
        "steady": baseline_df,
        "failing": baseline_df.mapInArrow(fails_once, baseline_df.schema),
    }.items():
        write_token_files(
            docs, f"{output_dir}/{name}", jobs.tokenizer_path(jobs.WORD_TOKENIZER), 2
        )
        tokens = read_token_files(spark, f"{output_dir}/{name}").selectExpr(
            "doc_id", "start", "string(token_ids)"
        )
        results.append(
            [
                count_rows(tokens),
                count_rows(duplicate_groups(docs)),
                count_rows(frequent_phrases(docs, 5, 2)),
            ]
        )
    assert results[0] == results[1] and all(results[0])


def test_task_retries_do_not_change_results(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=900)


if __name__ == "__main__":
    assert_results_match(sys.argv[1])
