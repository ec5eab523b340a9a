import os
from realtyflow.sources.landing import read_feed
from realtyflow.streaming.checkpoints import prepare_checkpoint

DAY = 86_400


def _write(path, text, age_days=0):
    path.write_text(text)
    stamp = 1_780_000_000 - age_days * DAY
    os.utime(path, (stamp, stamp))


def test_quotes_in_fields(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('a;b\n"say ""hi"" now";"x;y"\n"back\\";1\n')
    for infer in (True, False):
        rows = read_feed(spark, str(tmp_path), ";", infer=infer).collect()
        assert [tuple(r) for r in rows] == [('say "hi" now', "x;y"), ("back\\", "1")]


def test_only_local_checkpoints_are_written_plainly(spark):
    setting = "spark.sql.streaming.checkpointFileManagerClass"
    fresh = spark.newSession()
    prepare_checkpoint(fresh, "hdfs://cluster/checkpoint")
    assert fresh.conf.get(setting, None) is None
    prepare_checkpoint(fresh, "/tmp/checkpoint")
    assert fresh.conf.get(setting).endswith("FileSystemBasedCheckpointFileManager")
    fresh.conf.set(setting, "my.Manager")
    prepare_checkpoint(fresh, "file:///tmp/checkpoint")
    assert fresh.conf.get(setting) == "my.Manager"
