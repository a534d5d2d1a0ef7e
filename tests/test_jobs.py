"""Check each built-in job against its reference SQL, brute-force implementation or invariants."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from factweave import Dataset, save_graph, to_snapshot
from factweave.jobs.catalog import JOBS
from factweave.plans.lineage import materialize
from tests.support.compare import assert_same_rows, executed_plan, collect_rows
from tests.support.datasets import generate_edge_case_tables, tuples_to_dicts

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# In the "existing output" case, these jobs start from a store seeded with the dataset's graph,
# since a second run would be a no-op. All other jobs start from the output of their own first run.
MUTATING_JOBS = """
    add_observations compact_observations create_entities create_relations delete_subtrees
    erase_entities_and_mentions normalize_types
""".split()
# Exports reject an existing output directory, and init_graph counts existing rows, which the
# store tests cover.
JOBS_REQUIRING_NEW_FOLDER = ("export_json", "export_answers_json", "init_graph")

CASES = [
    *product(JOBS, ["sample", "awkward", "empty"]),
    *(
        (name, "existing output")
        for name, job in JOBS.items()
        if "output_dir" in signature(job).parameters
        and name not in JOBS_REQUIRING_NEW_FOLDER
    ),
]


def assert_no_slow_operator(df):
    plan = executed_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def checked_writes():
    """Check Parquet write plans for slow operators, since jobs do most of their work in writes."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        assert_no_slow_operator(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def datasets(spark, large_scale_spark, sample_dir, tmp_path_factory):
    edge_case_dir = tuples_to_dicts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
    return {
        "sample": (spark, sample_dir),
        "awkward": (large_scale_spark, edge_case_dir),
        "existing output": (spark, edge_case_dir),
        "empty": (spark, tuples_to_dicts(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def runs(request, datasets, tmp_path_factory):
    """Submit the selected cases to a thread pool up front, since small jobs leave cores idle."""
    output_root = tmp_path_factory.mktemp("outputs")

    def run_case(job, dataset):
        options = {}
        if dataset == "existing output":
            options["output_dir"] = str(output_root / job)
            JOBS["save_graph" if job in MUTATING_JOBS else job](
                *datasets[dataset], **options
            )
        result_df = JOBS[job](*datasets[dataset], **options)
        return result_df, collect_rows(result_df)

    cases = [
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_case, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_detects_cross_join_in_materialized_intermediate_table(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


def test_single_table_jobs_return_same_rows_for_store_and_dataset(
    spark, datasets, tmp_path
):
    store = save_graph(
        Dataset(spark, datasets["awkward"][1]).graph(), str(tmp_path / "store")
    )
    for name, df in to_snapshot(store.load()).tables().items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for (
        job
    ) in "sort_entities filter_ilike filter_fulltext similar_entity_names assign_ids".split():
        store_result_df, dataset_result_df = (
            JOBS[job](spark, str(path)) for path in (store.path, tmp_path)
        )
        assert_same_rows(collect_rows(store_result_df), collect_rows(dataset_result_df))
