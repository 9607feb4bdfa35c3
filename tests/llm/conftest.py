import pytest

from tallyline.operators import relational
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def docs_of(table):
    """Factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(
        [(n, text, "aa", "web") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


@pytest.fixture(scope="session")
def odd_docs(spark, table, tmp_path_factory):
    """Edge cases: nulls in every column, empty and long texts, duplicates and column conflicts."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(table(EDGE_CASE_ROWS, DOCUMENT_SCHEMA)).repartition(
        3
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 100")


@pytest.fixture
def many_tasks(spark):
    """Simulate large tables: no partition coalescing or broadcast joins, small Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def crowded_docs(table, monkeypatch):
    """Skewed documents: two rows (one all null) each have more copies than one task expands."""
    monkeypatch.setattr(relational, "COPIES_PER_CHUNK", 8)
    unique_rows = [(n, f"only row {n}", "aa", "books") for n in range(2, 42)]
    return table(
        [(1, "said many times", "aa", "web"), (None,) * 4] * 30 + unique_rows,
        DOCUMENT_SCHEMA,
    )
