import pytest

from kithstars.session import configured


@pytest.fixture(scope="session")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(params=["ordinary", "as if huge"])
def any_scale(request, spark, monkeypatch):
    """Run a test with default settings, then with every group oversized and broadcasts disabled."""
    spark_conf = {}
    if request.param == "as if huge":
        request.getfixturevalue("huge")
        spark_conf["spark.sql.execution.arrow.maxRecordsPerBatch"] = "7"
        for name, value in {
            "embedding_dedup.BLOCK_VECTORS": 16,
            "direction_cells.CELL_VECTORS": 2,
            "repeated_passages.MAX_SHARD_BYTES": 150,
            "repeated_passages.PASSAGE_WINDOWS": 64,
            "simhash.LOAD_SAMPLING": 1,
            "simhash.TILE_RESIDENTS": 8,
            "simhash.TILE_VISITORS": 20,
        }.items():
            monkeypatch.setattr(f"kithstars.llm.{name}", value)
    with configured(spark, spark_conf):
        yield
