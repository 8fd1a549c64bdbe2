import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quillstat.streaming import ratings as S
from quillstat.streaming.snapshots import create_commit_log, snapshot_upsert

UTC = dt.timezone.utc
DAY = 86_400


def _ts(days: float) -> int:
    return int(dt.datetime(2001, 1, 1, tzinfo=UTC).timestamp() + days * DAY)


def _at(epoch: int, extra_days: float = 0.0) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch + extra_days * DAY, tz=UTC).replace(tzinfo=None)


def _write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, S.EVENT_SCHEMA).repartition(1).write.mode("append").parquet(folder)


# Rating events made up for the test: a repeat arriving two batches later, a re-rating,
# a null and an out-of-range rating, one row 30 days late, one exactly on midnight of 1 January.
BATCHES = [
    [(1, 10, 4.0, _ts(0), _at(_ts(0), 0.1)), (2, 10, 3.5, _ts(0.5), _at(_ts(0.5), 0.2)), (3, 11, None, _ts(1), _at(_ts(1), 0.1))],
    [(1, 10, 2.0, _ts(2), _at(_ts(2), 0.1)), (4, 12, 5.5, _ts(2), _at(_ts(2), 0.3)), (5, 11, 1.0, _ts(-30), _at(_ts(-30), 33))],
    [(1, 10, 4.0, _ts(0), _at(_ts(0), 0.1)), (6, 12, 3.0, _ts(3), _at(_ts(3), 1))],
]


def test_ingest_dedupes_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    _write_batches(spark, f"{base}/in", BATCHES[:2])
    S.await_all(S.start_ingest(S.rating_stream(spark, f"{base}/in", 1), f"{base}/t", f"{base}/q", f"{base}/c"))
    _write_batches(spark, f"{base}/in", BATCHES[2:])
    for _ in range(2):
        S.await_all(S.start_ingest(S.rating_stream(spark, f"{base}/in", 1), f"{base}/t", f"{base}/q", f"{base}/c"))
    table = spark.read.parquet(f"{base}/t")
    assert table.count() == 5
    assert table.where((F.col("user_id") == 1) & (F.col("movie_id") == 10)).count() == 2
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{base}/q").collect())
    assert reasons == ["null_rating", "rating_out_of_range"]


def test_late_rows_and_daily_counts_partition_the_input(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    _write_batches(spark, f"{base}/in", BATCHES)
    S.await_all(S.start_late_quarantine(S.rating_stream(spark, f"{base}/in", 1), f"{base}/late", f"{base}/c1"))
    S.await_all(S.start_daily_counts(S.rating_stream(spark, f"{base}/in", 1), f"{base}/daily", f"{base}/c2"))
    late = spark.read.parquet(f"{base}/late").collect()
    assert [(r["user_id"], r["lateness_s"]) for r in late] == [(5, 33 * DAY)]
    daily = {r["day"]: r for r in S.daily_counts(spark, f"{base}/daily").collect()}
    assert sum(r["n_rows"] for r in daily.values()) + len(late) == sum(len(b) for b in BATCHES)
    first = daily[dt.date(2001, 1, 1)]
    assert (first["n_rows"], first["n_valid"]) == (3, 3)
    assert abs(first["mean_rating"] - (4.0 + 3.5 + 4.0) / 3) < 1e-12


def test_film_stats_do_not_depend_on_batching(spark):
    results = []
    for per_batch in (1, 3):
        base = tempfile.mkdtemp(prefix="stream-test-")
        _write_batches(spark, f"{base}/in", BATCHES)
        S.await_all(S.start_film_stats(S.rating_stream(spark, f"{base}/in", per_batch), f"{base}/f", f"{base}/c"))
        results.append(sorted(map(tuple, S.film_stats(spark, f"{base}/f").collect())))
    assert results[0] == results[1]
    by_film = {r[0]: r for r in results[0]}
    assert by_film[10][1] == 4 and abs(by_film[10][2] - 13.5) < 1e-12


def test_upsert_computes_a_batch_once(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    create_commit_log(spark, base)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    for number in range(2):
        snapshot_upsert(base, ["id"])(spark.range(5, numPartitions=1).mapInArrow(counted, "id long"), number)
    assert computed.value == 10


def test_upsert_reads_the_commit_log_once(spark, monkeypatch):
    from quillstat.streaming import snapshots

    base, reads, latest = tempfile.mkdtemp(prefix="stream-test-"), [], snapshots.latest_commit
    create_commit_log(spark, base)
    monkeypatch.setattr(snapshots, "latest_commit", lambda *args, **options: reads.append(1) or latest(*args, **options))
    upsert = snapshot_upsert(base, ["id"])
    for number in range(3):
        upsert(spark.range(number, number + 2).selectExpr("id", f"{number} AS batch"), number)
    upsert(spark.range(2, 4).selectExpr("id", "2 AS batch"), 2)  # a batch that comes again replaces its own snapshot
    assert len(reads) == 2
    found = snapshots.read_result(spark, base, "id long, batch int").collect()
    assert sorted(map(tuple, found)) == [(0, 0), (1, 1), (2, 2), (3, 2)]
