import pytest

from tallyforge import llm
from tallyforge.llm.__main__ import main
from tests.support import (
    assert_matches_sql,
    assert_matches_sql_under_stress,
    data_dir,
    find_queries_with_sql,
)


@pytest.mark.parametrize(
    "query", find_queries_with_sql(llm), ids=lambda query: query.__name__
)
def test_query_matches_equivalent_sql(spark, query):
    assert_matches_sql(spark, query, data_dir("sf0.01"))
    assert_matches_sql_under_stress(spark, query)


def test_cli_writes_query_results(spark, tmp_path, capsys):
    main(["--local", "page_texts", data_dir("sf0.001"), str(tmp_path)])
    assert int(capsys.readouterr().out) == spark.read.parquet(str(tmp_path)).count() > 0
