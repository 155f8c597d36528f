"""Test every report on invalid UTF-8 input, and the CLI that writes reports."""

import pytest
from pyspark.sql.functions import concat, lit

from kithstars.llm import __main__ as command
from kithstars.sources.scratch import scratch_scope
from tests.llm.corpus import make_documents, prose, table
from tests.plans import recorded_plans


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    """Write tables whose texts deliberately end in invalid UTF-8 and return their directory."""
    data_dir = tmp_path_factory.mktemp("damaged")
    corrupt_text = concat("text", lit(b" a@b.de token=abcdefg \xff\xc3").cast("string"))
    docs_df = make_documents(spark, map(prose, range(8))).withColumn(
        "text", corrupt_text
    )
    tables = {
        "documents": docs_df,
        "pages": docs_df.selectExpr(
            "doc_id AS page_id", "'http://host' AS url", "text AS html"
        ),
        "labels": table(spark, [(n, 1, n % 2) for n in range(8)], "labels"),
        "embeddings": table(spark, [(n, [1.0, n], 0) for n in range(8)], "embeddings"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", command.REPORTS)
def test_report_covers_every_row_without_cross_join(spark, damaged_dir, name):
    with scratch_scope(spark), recorded_plans() as plans:
        rows = command.REPORTS[name](spark, damaged_dir).collect()
    assert {row[0] for row in rows} == set(range(8))
    assert not any("Cartesian" in plan or "NestedLoop" in plan for plan in plans)


def test_cli_writes_report(spark, damaged_dir, tmp_path, shared_folder, monkeypatch):
    monkeypatch.setattr(command, "start_session", lambda name: spark)
    command.main(["quality_rules", damaged_dir, str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).filter("kept").count() == 8
    assert not list(shared_folder.iterdir())
