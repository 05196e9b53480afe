import os
import subprocess
import sys
from itertools import combinations
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.queries import PIECE_MODEL, read
from starloom.llm.vocabulary import resolve_tokenizer_path
from starloom.runtime import materialize
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Collect the input and each stage's output for the corpus with edge-case rows and conflicting columns added."""
    edge_case_df = documents(
        spark,
        [(i if i is None else i + 1000, text) for i, text in make_edge_case_rows()],
    )
    docs = read(spark, small_dir).unionByName(edge_case_df, allowMissingColumns=True)
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_each_filter_preserves_columns_and_reduces_corpus_size(stages):
    *stage_outputs, _ = stages.values()
    assert {tuple(rows[0].asDict()) for rows in stage_outputs} == {
        ("doc_id", "text", "lang", "source", "n_chars", *CONFLICTING_COLUMNS)
    }
    sizes = [sum(len(row.text or "") for row in rows) for rows in stage_outputs]
    assert all(before > after for before, after in zip(sizes, sizes[1:], strict=False))


def test_removes_exact_duplicates_and_benchmark_items(spark, small_dir, stages):
    texts = [row.text for row in stages["decontamination"]]
    assert len(set(texts)) == len(texts) > 100
    assert not any(
        item.text in text
        for item in read(spark, small_dir, "benchmark").collect()
        for text in texts
    )


def test_removes_near_duplicates(stages):
    def count_near_duplicate_pairs(rows):
        tokenized_texts = [(row.text or "").lower().split() for row in rows]
        shingle_sets = [
            set(zip(*(words[i:] for i in range(5)), strict=False))
            for words in tokenized_texts
            if len(words) >= 50
        ]
        return sum(
            5 * len(a & b) >= 4 * len(a | b)
            for a, b in combinations(shingle_sets, 2)
            if not a.isdisjoint(b)
        )

    assert (
        count_near_duplicate_pairs(stages["quality"])
        > count_near_duplicate_pairs(stages["decontamination"])
        == 0
    )


def test_final_stage_encodes_all_remaining_documents(stages):
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = sorted(tokenizer.encode(row.text) for row in stages["decontamination"])
    assert sorted(row.ids for row in stages["encoding"]) == expected


def test_runs_on_empty_tables(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read(spark, small_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "ids", "starts", "ends"],
        0,
    )


def test_runs_when_package_is_not_on_worker_pythonpath(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from pyspark.sql import SparkSession
import corpus_pipeline
settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": 2, "spark.checkpoint.dir": {str(tmp_path)!r}}}
spark = SparkSession.builder.master("local[2]").config(map=settings).getOrCreate()
print(corpus_pipeline.run(spark, {small_dir!r}).count())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr[-3_000:]
    assert int(result.stdout.split()[-1]) > 100
