"""Test that results are unaffected by executor loss and input partitioning."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from candlewick.llm.queries import nearest_vectors, read_table, secret_spans
from tests.outages import simulate_executor_loss


@pytest.fixture(scope="module")
def redealt_data(spark, small_data, tmp_path_factory) -> str:
    """Return a directory with the sample tables reordered and repartitioned into several files."""
    data_dir = tmp_path_factory.mktemp("redealt")
    for table in ("documents", "labels", "embeddings"):
        df = read_table(spark, small_data, table)
        repartitioned = df.repartition(3).sortWithinPartitions(F.hash(df.columns[0]))
        repartitioned.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [corpus_pipeline.run, secret_spans, nearest_vectors])
def test_executor_loss_after_each_write_does_not_change_results(
    spark, small_data, redealt_data, query
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        simulate_executor_loss(spark)

    expected = sorted(query(spark, small_data).collect(), key=str)
    with patch.object(DataFrameWriter, "parquet", write_with_executor_loss):
        result = query(spark, redealt_data)
    for _ in range(2):
        assert expected and sorted(result.collect(), key=str) == expected
        simulate_executor_loss(spark)
