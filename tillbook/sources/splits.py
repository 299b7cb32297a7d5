"""Access to the input splits of a file scan, which PySpark has no public API for."""

from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class FileSplit:
    """A byte range of one file, read by a single task."""

    def __init__(self, spark: SparkSession, partitioned_file: JavaObject):
        self._jvm = spark._jvm
        self._spark = spark
        self._planned = partitioned_file

    @property
    def start(self) -> int:
        return self._planned.start()

    @property
    def file_path(self) -> str:
        """The file's URI, spelled as in ``_metadata.file_path``."""
        return (
            self._jvm.org.apache.hadoop.fs.Path(self._planned.toPath().toString())
            .toUri()
            .toString()
        )

    def first_line(self, predicate: Callable[[bytes], bool]) -> bytes | None:
        """Return the first line matching ``predicate``, or None. Uses Spark's line reader and stops at the match."""
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        reader = (
            self._jvm.org.apache.spark.sql.execution.datasources.HadoopFileLinesReader(
                self._planned, hadoop_conf
            )
        )
        with closing(reader):
            while reader.hasNext():
                if predicate(line := bytes(reader.next().copyBytes())):
                    return line
        return None


def splits_by_task(scan: DataFrame) -> list[list[FileSplit]] | None:
    """Return each task's splits for a plain file scan, or None for any other DataFrame. Does not trigger a job."""
    plan = scan._jdf.queryExecution().sparkPlan()
    if plan.getClass().getSimpleName() != "FileSourceScanExec":
        return None
    return [
        [FileSplit(scan.sparkSession, split) for split in task.files()]
        for task in plan.inputRDD().partitions()
    ]
