"""Check each named query against its SQL or invariants on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kithstars.plans.catalog import QUERIES, get_query_sql
from kithstars.sources.paths import glob_paths
from kithstars.sources.scratch import scratch_path, scratch_scope
from tests import laws
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql, rows_of
from tests.inputs import write_data_folder
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, recorded_plans
from tests.scale import as_if_huge

# Queries whose row order must also match their reference SQL.
SORTED_QUERIES = ("sort_by_score", "sort_by_key")


class BaseQueryTests:
    """Shared query tests. Subclasses provide the ``data_dir`` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, data_dir):
        """Run the selected queries concurrently, since small ones leave most cores idle."""

        def run_query(name):
            with scratch_scope(spark), recorded_plans() as plans:
                result_df = QUERIES[name](spark, data_dir)
                scratch_dir = scratch_path(spark, "probe").rpartition("/")[0]
                input_files = "".join(result_df.inputFiles())
                unread_tables = [
                    t
                    for t in glob_paths(spark, f"{scratch_dir}/table-*")
                    if t[-32:] not in input_files
                ]
                return result_df.toArrow(), plans, unread_tables

        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(8)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES)
    def test_result(self, name, outcomes, data_dir):
        result, plans, unread_tables = outcomes[name].result()
        if get_query_sql(name):
            assert_matches_sql(
                result, get_query_sql(name), data_dir, in_order=name in SORTED_QUERIES
            )
        else:
            getattr(laws, name)(rows_of(result), data_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.findall("".join(plans))
        assert not unread_tables


class TestOrdinaryTables(BaseQueryTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, test_data):
        return str(test_data / "sf0.01")


class TestAwkwardTablesAsIfHuge(BaseQueryTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, spark, tmp_path_factory):
        with as_if_huge(spark):
            yield write_data_folder(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )


class TestEmptyTables(BaseQueryTests):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_data_folder(tmp_path_factory.mktemp("empty"))
