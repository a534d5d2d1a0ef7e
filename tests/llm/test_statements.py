import duckdb
import pytest

from factweave.llm import jobs, statements
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.warc_round_trip, statements.WARC_CAPTURES, id="warc_round_trip"
        ),
        pytest.param(
            jobs.jaccard_join, statements.JACCARD_COMPONENTS, id="jaccard_join"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    result_df = job(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.execute(sql)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_rows(result_df), expected.fetchall())
