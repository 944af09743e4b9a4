import pytest

from tidemark.__main__ import main, resolve


def test_a_named_job_writes_its_result(spark, data_root, work_dir):
    out = f"{work_dir}/out"
    main(["catalog.lookup_by_keys", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert written.columns == ["id", "name", "price", "updated_at"]
    assert written.count() == resolve("catalog.lookup_by_keys")(spark, f"{data_root}/sf0.001").count()


def test_unknown_jobs_are_refused():
    with pytest.raises(SystemExit):
        resolve("apply.no_such_job")
    with pytest.raises(SystemExit):
        resolve("apply_changes")
