"""Tests for publishing a corpus query from the command line."""

from tests.llm.support import write_corpus
from tests.support import collect_tuples
from tillbook.llm import __main__ as command_line


def test_publishes_query_and_prints_output_path(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda settings: spark)
    source_dir = write_corpus(tmp_path / "corpus", ["same", "other", "same", None, ""])
    command_line.main(["exact_duplicates", source_dir, str(tmp_path / "groups")])
    published_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert dict(collect_tuples(published_df.select("doc_id", "keep_id"))) == {
        0: 2,
        1: 1,
        2: 2,
        3: 4,
        4: 4,
    }
