import pytest

from fareline.llm.cli import main
from tests.llm import corpus


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    corpus.numbered(spark, ["same", "other", "same"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    path_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/result"]
    main(["exact_dedup", *path_args])
    with pytest.raises(SystemExit, match="exists already"):
        main(["line_dedup", *path_args])
    assert corpus.collect_sorted(
        spark.read.parquet(f"{tmp_path}/result"), "doc_id", "keep_id"
    ) == [(0, 2), (1, 1), (2, 2)]
