"""How the report refresh writes its cells."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from eventline.streaming import report


def test_few_writing_tasks_do_not_compute_all_partitions(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    rows = spark.range(0, 40, 1, 40).select(
        F.lit("e").alias("event"), F.col("id").cast("string").alias("date"), F.lit("p").alias("platform"), task("id").alias("count")
    )
    report._ReportWriter._write(rows, str(tmp_path / "report"), 0, 0)
    written = report.read_report(spark, str(tmp_path / "report")).collect()
    assert len({r.date for r in written}) == len({r["count"] for r in written}) == 40
    assert len(list((tmp_path / "report").rglob("*.parquet"))) <= 1 + spark.sparkContext.defaultParallelism // 8
