"""Streaming jobs: a finished stream equals the batch result; restarts repeat nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.jobs import streams as J
from ledgerline.operators import cleaning, totals
from ledgerline.plans.serving_table import ServingTable
from ledgerline.plans.versioned_table import VersionedTable, clone_of_folder
from ledgerline.streaming import jobs as S
from ledgerline.streaming.totals import TotalsStream
from tests.compare import assert_same_rows

CASES = [
    (J.streaming_landing_ingest, J.STREAMING_LANDING_INGEST_SQL),
    (J.streaming_quarantine, J.STREAMING_QUARANTINE_SQL),
    (J.streaming_dedup_transactions, J.STREAMING_DEDUP_TRANSACTIONS_SQL),
    (J.streaming_daily_totals, J.STREAMING_DAILY_TOTALS_SQL),
    (J.streaming_daily_run, J.STREAMING_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_finished_stream_matches_batch_result(spark, duck, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_landing_stream_file_by_file_with_restart(spark, duck, sf001):
    """Files arrive one per micro-batch; the stream is restarted part way."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    batches = [r[0] for r in lines.select("batch_id").distinct().orderBy("batch_id").collect()]
    source = f"{work}/incoming"
    table = clone_of_folder(spark, sf001, f"{work}/table")
    # Land the first half of the files, run the stream, then land the rest and run it again.
    half = len(batches) // 2
    for b in batches[:half]:
        lines.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(source)
    S.ingest_landing_stream(spark, source, table, f"{work}/run", max_files=1)
    for b in batches[half:]:
        lines.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(source)
    S.ingest_landing_stream(spark, source, table, f"{work}/run", max_files=1)
    S.ingest_landing_stream(spark, source, table, f"{work}/run", max_files=1)
    got = S.read_partitioned(spark, f"{work}/run/accepted", schemas.ACCEPTED_ROW)
    assert_same_rows(got, duck(sf001), J.STREAMING_LANDING_INGEST_SQL)
    # one committed version per accepted file, none twice
    own = table.log().where(F.col("writer") == "ledgerline-ingest")
    assert own.count() == own.select("source_file").distinct().count()


def test_accepted_lines_get_few_files(spark):
    """Lines of three made-up landing files, spread over eight tasks, are stored in one file each."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/accepted"
    lines = spark.range(240).select((F.col("id") % 3).alias("batch_id"), F.col("id").cast("int").alias("line_no"),
                                    F.lit("ok").alias("verdict"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TRANSACTION.fields])
    S.write_accepted(lines.repartition(8), path)
    stored = S.read_partitioned(spark, path, schemas.ACCEPTED_ROW)
    assert stored.count() == 240
    assert stored.select(F.input_file_name()).distinct().count() == 3


def test_log_stream_over_several_micro_batches(spark):
    """Versions are committed between stream runs, including an Overwrite and a replay."""
    utc = dt.timezone.utc
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{work}/table")

    def batch(rows):
        # Made-up transactions: (id, customer, amount, hour of 2026-03-10)
        return spark.createDataFrame(
            [(i, c, a, dt.datetime(2026, 3, 10, h, tzinfo=utc), "S") for i, c, a, h in rows],
            schemas.TRANSACTION)

    def check():
        # A new stream object each time: it resumes from what is stored.
        stream = TotalsStream(table, f"{work}/stream").advance(max_files=1)
        got = sorted(map(tuple, stream.survivors().collect()), key=str)
        want = sorted(map(tuple, cleaning.dedup(table.snapshot()).collect()), key=str)
        assert got == want
        want_t = totals.daily_customer_totals(table.snapshot())
        assert sorted(map(tuple, stream.totals().collect()), key=str) == sorted(map(tuple, want_t.collect()), key=str)

    table.append(batch([("a", "C1", 5.0, 1), ("b", "C2", -1.0, 2), (None, "C3", 2.0, 3)]))
    check()
    table.append(batch([("b", "C2", 4.0, 1), ("c", "C1", 1.5, 4), (None, "C4", 7.0, 0)]))
    table.append(batch([("b", "C2", 4.0, 1), ("c", "C1", 1.5, 4), (None, "C4", 7.0, 0)]))
    check()
    table.overwrite(batch([("z", "C9", 9.0, 5)]))
    table.append(batch([("z", "C9", 1.0, 2), ("y", "C8", 3.0, 6)]))
    check()


def made_up_batch(spark, *rows):
    """Made-up transactions: (id, customer, amount, hour of 2026-03-10)."""
    return spark.createDataFrame([(i, c, a, dt.datetime(2026, 3, 10, h, tzinfo=dt.timezone.utc), "S") for i, c, a, h in rows],
                                 schemas.TRANSACTION)


def test_survivors_are_kept_by_a_built_in_aggregation(spark):
    """A Python call for each id and each access to its state would take most of the time."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{work}/table")
    table.append(made_up_batch(spark, ("a", "C1", 5.0, 1)))
    TotalsStream(table, f"{work}/stream").advance()
    operators = spark.read.format("state-metadata").load(f"{work}/stream/changes-progress")
    assert {r["operatorName"] for r in operators.collect()} == {"stateStoreSave"}


def test_an_id_that_comes_again_and_again_keeps_its_state_small(spark):
    """Loads keep bringing one id, mostly with an earlier time than before, so its amount moves each time."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{work}/table")
    sizes = []
    for customer, hour in [("C1", 20), ("C2", 18), ("C3", 19), ("C4", 17), ("C5", 17), ("C6", 16)]:
        table.append(made_up_batch(spark, ("a", customer, 5.0, hour), (f"only-{customer}", customer, 1.0, 9)))
        got = TotalsStream(table, f"{work}/stream").advance().totals()
        assert sorted(got.collect()) == sorted(totals.daily_customer_totals(table.snapshot()).collect())
        state = spark.read.format("statestore").load(f"{work}/stream/changes-progress").where("key.transaction_id = 'a'")
        sizes.append(state.select(F.length(F.to_json("value"))).first()[0])
    assert len(set(sizes[1:])) == 1


def test_a_stop_between_feed_and_survivors_loses_nothing(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{work}/table")
    table.append(made_up_batch(spark, ("a", "C1", 5.0, 9), ("b", "C2", 3.0, 9)))
    TotalsStream(table, f"{work}/stream").advance()
    table.append(made_up_batch(spark, ("a", "C3", 4.0, 8)))
    with monkeypatch.context() as stopped:
        run = TotalsStream._run
        stopped.setattr(TotalsStream, "_run", lambda self, stream, name, *rest: 1 / 0 if name == "changes" else run(self, stream, name, *rest))
        with pytest.raises(Exception):
            TotalsStream(table, f"{work}/stream").advance()
    table.append(made_up_batch(spark, ("a", "C4", 2.0, 7), ("b", "C2", 9.0, 10)))
    got = TotalsStream(table, f"{work}/stream").advance().totals()
    assert {(r[0], r[2]) for r in got.collect()} == {("C4", 2.0), ("C2", 3.0)}


def test_totals_are_served_after_each_step(spark):
    """A key whose only transaction moves away gets back what was served before."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = VersionedTable(spark, f"{work}/table")
    day = dt.date(2026, 3, 10)
    original = spark.createDataFrame([("C1", day, 99.0), ("C7", day, None)], schemas.SERVED_TOTAL)
    stream = TotalsStream(table, f"{work}/stream", ServingTable(spark, f"{work}/served"), original)

    def append(write, *rows):
        # Made-up transactions: (id, customer, amount, hour of 2026-03-10)
        write(spark.createDataFrame([(i, c, a, dt.datetime(2026, 3, 10, h, tzinfo=dt.timezone.utc), "S") for i, c, a, h in rows],
                                    schemas.TRANSACTION))
        return {(r[0], r[2]) for r in stream.advance().serving.read().collect()}

    assert append(table.append, ("a", "C1", 5.0, 9), ("b", "C2", 3.0, 9)) == {("C1", 5.0), ("C2", 3.0), ("C7", None)}
    assert append(table.append, ("a", "C3", 4.0, 8), ("b", "C3", 1.0, 8)) == {("C1", 99.0), ("C3", 5.0), ("C7", None)}
    assert append(table.append, ("c", "C7", 2.0, 8)) == {("C1", 99.0), ("C3", 5.0), ("C7", 2.0)}
    assert append(table.overwrite, ("d", "C1", 6.0, 8)) == {("C1", 6.0), ("C7", None)}


def test_daily_run_resumes_where_it_stopped(spark, duck, sf0001, monkeypatch):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with monkeypatch.context() as stopped:
        stopped.setattr(TotalsStream, "advance", lambda self: 1 / 0)
        with pytest.raises(Exception):
            J.streaming_daily_run(spark, sf0001, run)
    assert_same_rows(J.streaming_daily_run(spark, sf0001, run), duck(sf0001), J.STREAMING_DAILY_RUN_SQL)
