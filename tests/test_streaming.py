import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tidewater.operators import words
from tidewater.streaming import jobs, read_published
from tidewater.streaming.published import Publisher, latest_version


def _write_json(folder, name, records):
    (folder / name).write_text(json.dumps(records, indent=2))


def test_feed_and_counts_survive_a_restart(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    first = [{"id": 1, "favNumber": 7, "name": "a"}, {"id": 2, "favNumber": None, "name": None},
             {"id": 2, "favNumber": None, "name": None}]
    second = [{"id": 3, "favNumber": 7, "name": " B"}, {"id": None, "favNumber": 2147483647, "name": "c"}]
    _write_json(source, "fav_1.json", first)
    sink, table = str(tmp_path / "sink"), str(tmp_path / "counts")
    feed_cp, counts_cp = str(tmp_path / "feed_cp"), str(tmp_path / "counts_cp")
    for query in jobs.fav_stream_fan_out(spark, str(source), sink, table, feed_cp, counts_cp):
        query.awaitTermination()
    assert sorted(rows(read_published(spark, table)), key=str) == sorted([(7, 1), (None, 2)], key=str)
    _write_json(source, "fav_2.json", second)
    _write_json(source, "fav_1_resent.json", first)
    jobs.fav_number_counts(spark, str(source), table, counts_cp).awaitTermination()
    jobs.fav_records_feed(spark, str(source), sink, feed_cp).awaitTermination()
    assert sorted(rows(read_published(spark, table)), key=str) == sorted(
        [(7, 3), (None, 4), (2147483647, 1)], key=str)
    fed = spark.read.parquet(sink)
    assert fed.count() == 8
    # Running the feed again with nothing new adds nothing.
    jobs.fav_records_feed(spark, str(source), sink, feed_cp).awaitTermination()
    assert spark.read.parquet(sink).count() == 8


def test_stream_word_counts_equal_batch_counts(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    (source / "a.txt").write_bytes(b"Sed sed  x\r\n\n   \n")
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "cp")
    jobs.stream_word_counts(spark, str(source), table, checkpoint).awaitTermination()
    (source / "b.txt").write_bytes(b" lead, Sed\n")
    jobs.stream_word_counts(spark, str(source), table, checkpoint).awaitTermination()
    lines = spark.createDataFrame([("Sed sed  x",), ("",), ("   ",), (" lead, Sed",)], "value string")
    expected = sorted(rows(words.word_count_raw(lines)))
    assert sorted(rows(read_published(spark, table))) == expected

    sink, feed_cp = str(tmp_path / "line_sink"), str(tmp_path / "line_cp")
    jobs.text_lines_feed(spark, str(source), sink, feed_cp).awaitTermination()
    assert sorted(rows(spark.read.parquet(sink))) == sorted(rows(lines))


def test_small_batches_give_the_same_counts(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    for i in range(5):
        _write_json(source, f"f{i}.json", [{"id": i, "favNumber": i % 2, "name": "n"}] * (i + 1))
    table, checkpoint = str(tmp_path / "counts"), str(tmp_path / "cp")
    query = jobs.fav_number_counts(spark, str(source), table, checkpoint, max_files=2)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    assert sorted(rows(read_published(spark, table))) == [(0, 9), (1, 6)]


def test_files_landing_while_running_are_read_once(spark, tmp_path):
    import time
    source = tmp_path / "live"
    source.mkdir()
    sink, checkpoint = str(tmp_path / "live_sink"), str(tmp_path / "live_cp")
    query = jobs.fav_records_feed(spark, str(source), sink, checkpoint, trigger={"processingTime": "200 milliseconds"})
    try:
        for i in range(4):
            # Each file is written under a hidden name and renamed, so the stream never sees half a file.
            hidden = source / f".f{i}.json"
            hidden.write_text(json.dumps([{"id": i, "favNumber": i, "name": f"n{i}"}] * 2))
            hidden.rename(source / f"f{i}.json")
            time.sleep(0.3)
        query.processAllAvailable()
    finally:
        query.stop()
    _write_json(source, "f4.json", [{"id": 4, "favNumber": 4, "name": "n4"}])
    jobs.fav_records_feed(spark, str(source), sink, checkpoint).awaitTermination()
    got = sorted(rows(spark.read.parquet(sink)))
    assert got == sorted([(i, i, f"n{i}") for i in range(4)] * 2 + [(4, 4, "n4")])


def test_many_small_files_do_not_take_a_task_each(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    tracker, sink = spark.sparkContext.statusTracker(), str(tmp_path / "sink")
    for start in range(2):
        for i in range(150):
            _write_json(source, f"f{start}{i:03}.json", [{"id": i, "favNumber": start, "name": "n"}])
        query = jobs.fav_records_feed(spark, str(source), sink, str(tmp_path / "cp"))
        query.awaitTermination()
        stages = [s for job in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 100
    assert spark.read.parquet(sink).count() == 300


def test_published_counts_follow_every_start(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    table, checkpoint = tmp_path / "published" / "counts", str(tmp_path / "cp")
    for start in range(3):
        for i in range(3):
            _write_json(source, f"f{start}{i}.json", [{"id": i, "favNumber": i, "name": "n"}])
        query = jobs.fav_number_counts(spark, str(source), str(table), checkpoint, max_files=1)
        query.awaitTermination()
        assert len(query.recentProgress) >= 3
        assert sorted(rows(read_published(spark, str(table)))) == [(i, start + 1) for i in range(3)]


def test_stream_vocabulary_only_grows_by_new_tokens(spark, tmp_path):
    source = tmp_path / "lines"
    source.mkdir()
    table, checkpoint = str(tmp_path / "size"), str(tmp_path / "cp")
    sizes = []
    for name, text in [("a", b"One two, TWO\n\n"), ("b", b"two one\n"), ("c", b"two\r\nthree!\n   \n")]:
        (source / f"{name}.txt").write_bytes(text)
        jobs.stream_vocabulary_size(spark, str(source), table, checkpoint).awaitTermination()
        sizes += rows(read_published(spark, table))
    # one, two and the empty token; nothing new; then three, and two with its carriage return.
    assert sizes == [(3,), (3,), (5,)]


def test_latest_favourite_is_by_time_not_by_arrival(spark, tmp_path):
    schema = "file_name string, file_time timestamp, id bigint, favNumber int, name string"
    source, table, checkpoint = str(tmp_path / "records"), str(tmp_path / "latest"), str(tmp_path / "cp")

    def deliver(*records):
        values = ", ".join(f"('{f}', timestamp'2024-01-0{day}', {i}, {number}, {name})" for f, day, i, number, name in records)
        spark.sql(f"SELECT * FROM VALUES {values} AS t(file_name, file_time, id, favNumber, name)").selectExpr(
            "file_name", "file_time", "cast(id as bigint) id", "cast(favNumber as int) favNumber", "cast(name as string) name"
        ).write.mode("append").parquet(source)
        jobs.latest_favourites(spark.readStream.schema(schema).parquet(source), table, checkpoint).awaitTermination()
        return sorted(rows(read_published(spark, table).select("id", "favNumber", "name")))

    assert deliver(("b", 2, 1, 7, "'x'"), ("b", 2, "null", 7, "'x'")) == [(1, 7, "x")]
    assert deliver(("a", 1, 1, 9, "'old'"), ("a", 1, 2, "null", "null")) == [(1, 7, "x"), (2, None, None)]
    assert deliver(("c", 2, 1, "null", "'y'"), ("c", 2, 1, 3, "null")) == [(1, 3, None), (2, None, None)]


def test_readers_never_find_a_gap(spark, tmp_path):
    source, table = tmp_path / "incoming", str(tmp_path / "counts")
    source.mkdir()
    for i in range(20):
        _write_json(source, f"f{i:02}.json", [{"id": k, "favNumber": k, "name": "n"} for k in range(5)])
    query = jobs.fav_number_counts(spark, str(source), table, str(tmp_path / "cp"), max_files=1)
    seen = []
    while query.isActive:
        if seen or latest_version(spark, table):
            seen.append(read_published(spark, table).agg(F.sum("count")).first()[0])
    query.awaitTermination()
    assert len(query.recentProgress) >= 20 and len(set(seen)) > 3
    # Each read sees one whole version: every file brings five records.
    assert seen == sorted(seen) and {n % 5 for n in seen} == {0}
    assert sorted(rows(read_published(spark, table))) == [(k, 20) for k in range(5)]


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    source, table, checkpoint = tmp_path / "incoming", str(tmp_path / "counts"), str(tmp_path / "cp")
    source.mkdir()
    _write_json(source, "a.json", [{"id": 1, "favNumber": n, "name": "n"} for n in [*range(200), None]])
    jobs.fav_number_counts(spark, str(source), table, checkpoint).awaitTermination()
    before = latest_version(spark, table)
    _write_json(source, "b.json", [{"id": 1, "favNumber": None, "name": "n"}])
    jobs.fav_number_counts(spark, str(source), table, checkpoint).awaitTermination()
    after = latest_version(spark, table)
    assert len(before.folders) == 16 and sum(before.folders[b] != after.folders[b] for b in before.folders) == 1
    assert dict(rows(read_published(spark, table))) == dict.fromkeys(range(200), 1) | {None: 2}


def test_a_new_checkpoint_starts_afresh_and_a_repeated_batch_changes_nothing(spark, tmp_path):
    source, table = str(tmp_path / "records"), str(tmp_path / "counts")
    spark.range(5).write.parquet(source)

    def run(checkpoint, number=None):
        def publish(batch, own):
            publisher(batch, own if number is None else number)
        publisher = Publisher(table, keep_seconds=0).update(["id"], 4)
        counts = jobs.running_count(spark.readStream.schema("id long").parquet(source), "id")
        counts.writeStream.option("checkpointLocation", str(tmp_path / checkpoint)).trigger(availableNow=True).outputMode("update").foreachBatch(publish).start().awaitTermination()
        return sorted(rows(read_published(spark, table)))

    assert run("a") == [(i, 1) for i in range(5)]
    spark.range(3).write.mode("append").parquet(source)
    assert run("a", number=0) == [(i, 1) for i in range(5)]
    assert run("b") == [(i, 1 + (i < 3)) for i in range(5)]
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "nothing"))
