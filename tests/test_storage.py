import pytest
from pyspark.ml import PipelineModel

from featureworks.plans.training import save_model
from featureworks.sources.storage import write_table
from tests.support import assert_same_rows


def test_write_table_overwrites_complete_and_partial_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    assert write_table(spark.range(3), str(tmp_path)).count() == 3
    (tmp_path / "_SUCCESS").unlink()
    assert_same_rows(write_table(spark.range(1), str(tmp_path)), [(0,)])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path / target))
    with pytest.raises(FileExistsError, match="notes.txt"):
        save_model(spark, PipelineModel([]), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "kept"
