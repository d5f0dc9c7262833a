import pytest

from coldtrail import schemas
from coldtrail.sources.lookup import read_lookup


@pytest.fixture
def small_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lookup_csv_is_read_with_its_declared_types(spark, tmp_path):
    (tmp_path / "devices.csv").write_text(",".join(schemas.LOOKUP_COLUMNS) + "\nd1,F1,North depot,,,2.0,8.0,fridge\n")
    (row,) = read_lookup(spark, str(tmp_path / "devices.csv")).collect()
    assert tuple(row) == ("d1", "F1", "North depot", None, None, 2.0, 8.0, "fridge")
