"""Compare every job that has a reference SQL statement with that statement's result in DuckDB."""

import pytest

from keepline import crosscheck
from keepline.cli import get_all_jobs
from tests.awkward import add_edge_cases
from tests.support import SourceFolder, assert_same_table, sql_settings, stated_result

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in crosscheck.list_statement_names()]


@pytest.fixture(scope="module")
def awkward(tiny, tmp_path_factory) -> str:
    source = SourceFolder(tiny, tmp_path_factory.mktemp("awkward") / "source")
    add_edge_cases(source)
    return source.folder


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward, many_partitions, name):
    with sql_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_same_table(JOBS[name](spark, awkward), stated_result(name, awkward))


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, data_dir, request, name):
    folder = str(data_dir / request.config.getoption("--tables"))
    assert_same_table(JOBS[name](spark, folder), stated_result(name, folder))
