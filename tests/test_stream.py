"""The post stream ingests every valid line exactly once across stops and restarts."""

import tempfile

from pyspark.sql import functions as F

from kestrel.sources.files import read_table
from kestrel.sources.posts import valid_posts
from kestrel.streaming import posts as stream


def test_restarts_lose_and_double_nothing(spark, sf001):
    base = tempfile.mkdtemp(prefix="kestrel-stream-")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    lines = read_table(spark, sf001, "post_lines").select("line_id", "source_file", "value")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    cut = files[len(files) // 2]
    lines.where(F.col("source_file") < cut).repartition(3).write.mode("append").parquet(landing)
    stream.start_post_ingest(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with no new files must add nothing.
    stream.start_post_ingest(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    lines.where(F.col("source_file") >= cut).repartition(2).write.mode("append").parquet(landing)
    stream.start_post_ingest(spark, landing, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = stream.read_ingested_posts(spark, out)
    expected = valid_posts(lines)
    assert got.count() == expected.count()
    assert got.select("line_id").distinct().count() == got.count()
    assert got.exceptAll(expected).count() == 0
    n_bad = stream.read_quarantine(spark, out).count()
    assert got.count() + n_bad == lines.count()
