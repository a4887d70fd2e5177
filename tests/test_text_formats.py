"""Plain-text readers and writers, on small files the test writes."""

from __future__ import annotations
from feedlens.sources import text_formats as tf


def test_stop_word_lines(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\nThe\nso than\n\n")
    words = [r.word for r in tf.read_stop_word_lines(spark, str(tmp_path / "stop.txt")).collect()]
    assert words == ["the", "The", "so than", ""]


def test_grid_csv(spark, tmp_path):
    lines = ["1,2,3,4,5,6,7,1,2,3,4", "1,2,3", "1,2,3,4,5,6,7,1,2,3,x", "1,,3,4,5,6,7,1,2,3,4",
             "7,7,7,7,7,7,7,7,7,7,7"]
    (tmp_path / "g.csv").write_bytes(("\r\n".join(lines) + "\r\n").encode())
    good, bad = tf.read_grid_csv(spark, str(tmp_path / "g.csv"))
    assert sorted(r.c0 for r in good.collect()) == [1, 7]
    assert bad.count() == 3


def test_list_folder(spark, tmp_path):
    (tmp_path / "c++").mkdir()
    (tmp_path / "c++" / "a b.txt").write_text("abc")
    (tmp_path / "c++" / "_marker").write_text("")
    rows = tf.list_folder(spark, str(tmp_path)).collect()
    assert [(r.parent, r.n_bytes) for r in rows] == [("c++", 3)]


def test_json_post_stream(spark, tmp_path):
    from feedlens.sources.tables import post_stream
    src = tmp_path / "in"
    src.mkdir()
    # made-up posts for the test
    (src / "a.json").write_text('{"post_id": 1, "user_id": 2, "ts": "2026-03-14T00:00:01Z", "text": "#a #b"}\n'
                                '{"post_id": 2, "user_id": 2, "ts": "2026-03-14T00:00:03Z", "text": null}\n')
    out = tmp_path / "out"
    q = (post_stream(spark, str(src), "json").writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(out)))
    q.awaitTermination()
    rows = sorted((r.post_id, r.text) for r in spark.read.parquet(str(out)).collect())
    assert rows == [(1, "#a #b"), (2, None)]


def test_files_keep_long_paths(spark):
    from feedlens.session import fresh_dir
    from feedlens.sources.files import read_written_files, write_whole_files
    paths = ["/a/b", "/corpus/train/" + "long name, " * 30 + "é😀=%/x", "/" + "😀" * 130, "/" + "=" * 59, "/" + "=" * 60]
    rows = spark.createDataFrame([(p, f"text\n{i}\n") for i, p in enumerate(paths)], "path string, text string")
    root = fresh_dir(spark, "long-paths")
    back = read_written_files(spark, root, parts=write_whole_files(rows, root))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
