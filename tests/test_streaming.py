"""Test streaming jobs with restarts, late data and long runs. The clips and comments built here are synthetic."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.plans import comments_sql, messages_sql, music_sql, scenes_sql
from sluicebox.sources.stored import MergeOnReadTable
from sluicebox.sources.tables import read_table
from sluicebox.streaming import counts, faces, listens
from sluicebox.streaming.feed import StreamSource
from tests.support import assert_matches_sql


class InterruptedFeed(StreamSource):
    def start(self, name, stream_df, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")

        return super().start(name, stream_df, process_then_fail)


@pytest.fixture
def replay(spark, dirty_dir, tmp_path):
    """Stream a table to a job in random order over two runs, failing the first run before it commits a batch."""

    def run(table_name, job):
        arrow_table = pq.read_table(f"{dirty_dir}/{table_name}.parquet")
        *early_splits, late_split = np.array_split(
            np.random.default_rng(0).permutation(len(arrow_table)), 3
        )
        source_args = spark, str(tmp_path / "in"), str(tmp_path / "state"), 1, None, 2
        (tmp_path / "in").mkdir()
        for i, split in enumerate(early_splits):
            pq.write_table(arrow_table.take(split), tmp_path / "in" / f"{i}.parquet")
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(InterruptedFeed(*source_args))
        pq.write_table(arrow_table.take(late_split), tmp_path / "in" / "late.parquet")
        return StreamSource(*source_args), job(StreamSource(*source_args))

    return run


class MicroBatchFeed:
    """Test harness that streams one file per micro-batch and records state row counts and stored table lookups."""

    def __init__(self, spark, base_dir, make_tables):
        self.state_rows = []
        self.lookups = []
        self.rows = []
        queries = []

        class RecordingSource(StreamSource):
            def start(self, name, stream_df, process_batch):
                queries.append(super().start(name, stream_df, process_batch))
                return queries[-1]

        (base_dir / "in").mkdir()
        self._feed = RecordingSource(
            spark, str(base_dir / "in"), str(base_dir / "state"), 1, state_partitions=2
        )
        self._make_tables = make_tables
        self._queries = queries

    def run(self, job, table_name, batches):
        for rows in batches:
            self.rows += rows
            path = f"{self._feed.input_dir}/{len(self.rows)}.parquet"
            pq.write_table(
                pq.read_table(
                    f"{self._make_tables(**{table_name: rows})}/{table_name}.parquet"
                ),
                path,
            )
            os.utime(path, (len(self.rows), len(self.rows)))
        result_df = job(self._feed)
        for progress in self._queries[-1].recentProgress:
            self.state_rows.append(
                sum(operator.numRowsTotal for operator in progress.stateOperators)
            )
        return result_df


@pytest.fixture
def deliveries(spark, tmp_path, make_tables, monkeypatch):
    harness = MicroBatchFeed(spark, tmp_path, make_tables)
    original_history = MergeOnReadTable.history

    def history_spy(table, among=None):
        harness.lookups += [table.path] * (among is not None)
        return original_history(table, among)

    monkeypatch.setattr(MergeOnReadTable, "history", history_spy)
    return harness


def messages_of_week(week):
    monday = dt.datetime(2001, 3, 19) + dt.timedelta(weeks=week)
    timestamps = monday, monday + dt.timedelta(days=7, microseconds=-1)
    return [
        (timestamp, sender, 99, None, None)
        for timestamp in timestamps
        for sender in range(10)
    ]


def make_daily_comments(day, ids=range(10)):
    return [
        (
            100 * day + i,
            86_400 * (16_500 + day) + 4000 * i,
            f"c{i % 2}",
            None,
            0,
            "best " * (i % 3),
        )
        for i in ids
    ]


def test_closed_weeks_are_evicted_from_state_and_updated_by_late_messages(
    deliveries, make_tables
):
    batches = [
        *map(messages_of_week, range(6)),
        messages_of_week(0)[:3] + messages_of_week(6),
        messages_of_week(-5),
    ]
    deliveries.run(counts.weekly_edge_counts, "message_log", batches)
    sink_df = deliveries.run(
        counts.weekly_edge_counts,
        "message_log",
        [[*messages_of_week(0), *messages_of_week(5)]],
    )
    assert_matches_sql(
        sink_df, messages_sql.WEEKLY_COUNTS, make_tables(message_log=deliveries.rows)
    )
    assert (
        deliveries.state_rows[:7] == [10, 20, 30, 30, 30, 30, 30]
        and max(deliveries.state_rows) == 30
    )
    assert not deliveries.lookups


def test_comments_are_deduplicated_after_state_eviction(deliveries, make_tables):
    deliveries.run(
        counts.word_by_day,
        "forum_comments",
        [2 * make_daily_comments(3 * day) for day in range(5)],
    )
    assert deliveries.state_rows == [12, 24, 24, 24, 24] and not deliveries.lookups

    future_rows = make_daily_comments(9000, [1])
    overlapping_rows = 2 * make_daily_comments(0, range(5, 15))
    batches = [
        overlapping_rows + make_daily_comments(12) + future_rows,
        overlapping_rows,
        make_daily_comments(12, range(20)),
    ]
    sink_df = deliveries.run(counts.word_by_day, "forum_comments", batches)
    assert_matches_sql(
        sink_df, comments_sql.WORD_BY_DAY, make_tables(forum_comments=deliveries.rows)
    )


def test_in_order_frames_use_state_and_late_frames_use_table_lookup(
    spark, deliveries, make_tables
):
    def make_image(path, person_id):
        return {
            "file_path": path,
            "faces": [{"x1": person_id, "x2": 9, "embedding": [person_id + 0.1] * 128}],
        }

    def make_frames(clip, *frame_numbers):
        return [
            make_image(f"video/{clip}/{number:06}", number % 3)
            for number in frame_numbers
        ]

    gallery = [
        make_image(f"gallery/person{person_id}", person_id) for person_id in (0, 1)
    ]
    gallery_df = read_table(spark, make_tables(media_files=gallery), "media_files")

    def run_and_check(*batches):
        sink_df = deliveries.run(
            lambda source: faces.label_faces(source, gallery_df), "media_files", batches
        )
        rows_by_path = {row["file_path"]: row for row in gallery + deliveries.rows}
        assert_matches_sql(
            sink_df,
            scenes_sql.VIDEO_FACES,
            make_tables(media_files=list(rows_by_path.values())),
        )

    no_faces = {"file_path": "video/c/000005"}
    run_and_check(
        make_frames("a", 2, 1) + make_frames("b", 3) + [no_faces],
        make_frames("a", 3, 6, 7, 15) + make_frames("b", 4),
    )
    run_and_check(make_frames("a", 16) + make_frames("c", 6))
    assert not deliveries.lookups and deliveries.state_rows == [3, 3, 3]
    run_and_check(
        make_frames("a", 5, 15, 17) + make_frames("b", 1) + make_frames("c", 7)
    )
    assert len(deliveries.lookups) == 1


def test_weekly_edge_counts_matches_sql_after_restart(replay, dirty_dir):
    _, sink_df = replay("message_log", counts.weekly_edge_counts)
    assert_matches_sql(sink_df, messages_sql.WEEKLY_COUNTS, dirty_dir)


def test_word_by_day_matches_sql_after_restart(replay, dirty_dir):
    _, sink_df = replay("forum_comments", counts.word_by_day)
    assert_matches_sql(sink_df, comments_sql.WORD_BY_DAY, dirty_dir)


def test_label_faces_matches_sql_after_restart(spark, replay, dirty_dir):
    _, sink_df = replay(
        "media_files",
        lambda src: faces.label_faces(src, read_table(spark, dirty_dir, "media_files")),
    )
    assert_matches_sql(sink_df, scenes_sql.VIDEO_FACES, dirty_dir)


def test_upsert_listens_matches_sql_after_restart(spark, replay, dirty_dir):
    source, sink_df = replay(
        "listens",
        lambda src: listens.upsert_listens(
            src, read_table(spark, dirty_dir, "artists")
        ),
    )
    assert_matches_sql(sink_df, music_sql.MERGED_LISTENS, dirty_dir)
    n_rejected = (
        listens.rejected_listens(source).read().groupBy().sum("n_rows").first()[0]
    )
    assert (
        n_rejected
        == read_table(spark, dirty_dir, "listens").filter("weight IS NULL").count()
    )
