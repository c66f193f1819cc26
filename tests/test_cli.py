"""The command-line runner writes a job's result."""

from clickhaven.__main__ import job_names, main
from tests.helpers import data_dir


def test_runner_writes_result(spark, tmp_path):
    assert "batch_views_refresh" in job_names() and "location_counts_day" in job_names()
    out = str(tmp_path / "out")
    main(["run", "location_counts_year", data_dir("sf0.001"), "--out", out])
    df = spark.read.parquet(out)
    assert df.columns == ["year", "location", "count"]
    assert df.count() > 0


def test_live_command_resumes_from_its_checkpoint(spark, tmp_path):
    import os
    import shutil

    from pyspark.sql import functions as F

    from clickhaven.sources import views

    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    source = os.path.join(data_dir("sf0.001"), "event_messages.parquet")
    view, ckpt = str(tmp_path / "view"), str(tmp_path / "ckpt")
    command = ["live", str(topic_dir), view, ckpt, "--format", "parquet", "--once"]
    # The same capture delivered twice as two files: the second run adds it once more.
    shutil.copy(source, topic_dir / "a.parquet")
    main(command)
    first = views.read_view(spark, view, "hour").agg(F.sum("count")).first()[0]
    shutil.copy(source, topic_dir / "b.parquet")
    main(command)
    main(command)
    assert views.read_view(spark, view, "hour").agg(F.sum("count")).first()[0] == 2 * first > 0


def test_refresh_command_keeps_stored_views(spark, tmp_path):
    import os

    from clickhaven.plans import refresh

    raw, views = os.path.join(data_dir("sf0.001"), "raw_events.parquet"), str(tmp_path / "views")
    main(["refresh", raw, views])
    first = sorted(map(str, refresh.read_all_views(spark, views).collect()))
    main(["refresh", raw, views, "--since", "2025-01-15T12:00"])
    assert first and sorted(map(str, refresh.read_all_views(spark, views).collect())) == first
