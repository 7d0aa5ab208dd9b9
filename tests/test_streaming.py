"""Streaming results match batch results regardless of arrival order, micro-batching and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from keepline import streaming
from keepline.errors import MissingInputError
from keepline.streaming.runner import without_repeats
from tests.support import assert_same_table, sql_settings, stated_result

STREAMED_TABLES = {
    "stream_audit_log": "assistant_requests",
    "stream_privacy_blocks": "assistant_requests",
    "stream_ticket_features": "service_requests",
    "stream_risk_alerts": "subscribers",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_batch_with_late_data_duplicates_and_restart(
    spark, source, output, name, table
):
    job = getattr(streaming, name)
    expected = stated_result(name, source.folder)
    rows = source.table(table)
    first, second, third = np.array_split(
        np.random.default_rng(3).permutation(rows.num_rows), 3
    )
    source.drop_table(table)
    source.path(table).mkdir()

    def write_input_file(file_stem: str, *row_indices: np.ndarray) -> None:
        pq.write_table(
            rows.take(np.concatenate(row_indices)),
            source.path(table) / f"{file_stem}.parquet",
        )

    with sql_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_input_file("a", first)
        write_input_file("b", second)
        job(spark, source.folder, output, files_per_batch=1)

        # Simulate a crash after the second micro-batch was written but before it was committed to the checkpoint.
        for commit_file in (output / "progress" / "commits").glob("*1*"):
            commit_file.unlink()
        write_input_file("c", third, first)
        assert_same_table(job(spark, source.folder, output), expected)


def test_audit_log_is_partitioned_by_utc_date(spark, source, output):
    with sql_settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.shuffle.partitions": "2",
        },
    ):
        streaming.stream_audit_log(spark, source.folder, output)
    for part_file in (output / "audit_log").glob("date=*/*.json"):
        day = part_file.parent.name.removeprefix("date=")
        assert all(
            f'"timestamp_utc":"{day}T' in line
            for line in part_file.read_text().rstrip("\n").split("\n")
        )
    expected_partitions = {
        f"date={row['requested_at'].date()}"
        for row in source.rows("assistant_requests")
    }
    assert {
        folder.name for folder in (output / "audit_log").glob("date=*")
    } == expected_partitions


def test_risk_alerts_raise_on_missing_feature_column(spark, source):
    source.drop_column("subscribers", "device_brand")
    with pytest.raises(MissingInputError, match="device_brand"):
        streaming.stream_risk_alerts(spark, source.folder)


def test_most_duplicates_are_dropped_before_the_state_store(spark, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    sink_dir = str(tmp_path / "kept")
    spark.range(0, 60_000, 1, 2).selectExpr(
        "if(id % 2 = 0, least(id, 100), null) as key"
    ).write.parquet(input_dir)
    deduped = without_repeats(
        spark.readStream.schema("key long").parquet(input_dir), "key"
    )
    query = deduped.writeStream.trigger(availableNow=True).start(
        sink_dir, checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert [
        row["key"] for row in spark.read.parquet(sink_dir).orderBy("key").collect()
    ] == [None, *range(0, 101, 2)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 20
    )
