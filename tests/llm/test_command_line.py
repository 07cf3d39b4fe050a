import pytest
from pyspark.errors import AnalysisException

from airshed.llm.__main__ import build_parser, main
from airshed.llm.queries import personal_data_report
from tests.comparing import assert_same_rows, collect_rows


def test_help_lists_queries_and_excludes_helpers():
    help_words = build_parser().format_help().split()
    assert {"near_duplicates", "fingerprint_matches", "shard_manifest"} <= set(
        help_words
    )
    assert "read_corpus_table" not in help_words


def test_writes_query_output_and_fails_if_path_exists(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "report")
    args = ["personal_data_report", "--data", data_dir, "--output", output_dir]
    main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    assert_same_rows(
        spark.read.parquet(output_dir),
        collect_rows(personal_data_report(spark, data_dir)),
    )
