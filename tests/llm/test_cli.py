"""Tests for the text operator CLI. The email address is fictitious."""

import pytest
from pyspark.errors import AnalysisException

from flagfall.llm import cli
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, write_corpus


def test_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=documents(spark, [(1, "ask kim@mail.example"), (2, None)])
    )
    output_path = str(tmp_path / "found")
    args = ["personal_data_spans", "--corpus", corpus_dir, "--output", output_path]
    cli.main(args, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args, spark)
    assert_same_rows(
        spark.read.parquet(output_path).select("doc_id", "spans"),
        [(1, "email:4:20"), (2, "")],
    )
