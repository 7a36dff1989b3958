"""Tests for the LLM command-line interface. The email address and secret are synthetic."""

from __future__ import annotations

import pytest

from lootsmith.llm.__main__ import main
from lootsmith.llm.queries import read_texts
from tests.llm.corpus import documents, prose


def test_pseudonymization_job_requires_secret_and_writes_output(spark, tmp_path):
    documents(spark, [(1, "ask jo@example.com")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "secret").write_text("open sesame\n")
    command = ["pseudonymous_documents", str(tmp_path), str(tmp_path / "result")]
    with pytest.raises(SystemExit):
        main(command)

    assert main([*command, "--secret-file", str(tmp_path / "secret")]) == 0

    [row] = spark.read.parquet(str(tmp_path / "result")).collect()
    assert row.n_replaced == 1 and "jo@example" not in row.text


def test_reports_missing_table(spark, tmp_path, capsys):
    assert main(["page_articles", str(tmp_path), str(tmp_path / "result")]) == 1
    assert "no table" in capsys.readouterr().err


@pytest.mark.parametrize("files", [1, 2])
def test_repartitions_only_single_file_tables(spark, tmp_path, capsys, files):
    docs = documents(spark, [(n, prose(5, n)) for n in range(40)])
    docs.repartition(files).write.parquet(str(tmp_path / "documents.parquet"))
    texts = read_texts(spark, str(tmp_path))
    texts.explain()
    assert ("Exchange" in capsys.readouterr().out) == (files == 1)
    assert sorted(texts.collect()) == docs.collect()
