"""Check that every job with a SQL definition returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_reference_sql, rows_of
from tests.inputs import write_inputs
from touchline.definitions import has_sql_definition
from touchline.jobs import all_jobs

JOBS_WITH_SQL_DEFINITION = [name for name in all_jobs() if has_sql_definition(name)]

# The reference queries do not specify these columns' values. Other tests check their constraints.
UNCOMPARED_COLUMNS = {
    "player_sk",
    "manager_sk",
    "club_sk",
    "file_no",
    "predicted_points",
    "predicted_goals",
    "risk",
    "style",
}


@pytest.fixture(scope="module")
def roots(awkward_root, sample_root):
    return {"awkward": awkward_root, "sample": sample_root("sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, roots):
    """Run the selected jobs concurrently. On tables this small, one job leaves most cores idle."""

    def run_job(name: str, dataset: str):
        return all_jobs()[name](spark, roots[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if getattr(item, "function", None) is test_job_matches_its_definition
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_its_definition(results, roots, name, data):
    actual = results[name, data].result()
    expected = run_reference_sql(name, roots[data])
    assert [
        c for c in actual.column_names if c not in UNCOMPARED_COLUMNS
    ] == expected.column_names
    assert_same_rows(actual, expected)

    for entity in ("player", "manager", "club"):
        if f"{entity}_sk" in actual.column_names:
            version_cols = [f"{entity}_id", f"{entity}_valid_from", "valid_from"]
            key_rows = rows_of(
                actual,
                f"{entity}_sk",
                *(c for c in version_cols if c in actual.column_names),
            )
            pairs = {(row[0], row[1:]) for row in key_rows if row[0] is not None}
            assert len({key for key, _ in pairs}) == len(
                pairs
            ), "a key stands for two versions"
            if "valid_from" in actual.column_names:
                assert (
                    len(pairs) == actual.num_rows
                ), "a dimension row has no key of its own"
            else:
                assert len({version for _, version in pairs}) == len(
                    pairs
                ), "a version has two keys"


@pytest.mark.parametrize(
    "name",
    [name for name in all_jobs() if name not in JOBS_WITH_SQL_DEFINITION]
    + ["gold_from_stored_silver", "gold_club_overview"]
    + ["player_corrections_merge", "club_style_clusters"],
)
def test_job_runs_on_empty_tables(spark, tmp_path, name):
    root = write_inputs(tmp_path)
    result_df = all_jobs()[name](spark, root)
    if has_sql_definition(name):
        assert_same_rows(result_df, run_reference_sql(name, root))
    elif "row_count" in result_df.columns:
        assert result_df.filter("row_count > 0").isEmpty()
    else:
        assert result_df.isEmpty()
