"""Repartitioning helpers for when input size alone gives too little parallelism."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive parsing.

    A scan with enough parallelism is returned unchanged, so large inputs are not shuffled.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    uses_all_cores = (
        scan.rdd.getNumPartitions() > num_cores or len(scan.inputFiles()) >= num_cores
    )
    return scan if uses_all_cores else scan.repartition(num_cores)


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Rows are first exploded into chunks and repartitioned across all cores, so a row with millions
    of copies is not expanded by a single task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    remaining = F.explode(F.sequence(count_col, F.lit(1), F.lit(-chunk)))
    chunks = (
        df.filter(F.col(count_col) > 0)
        .withColumn("_left", remaining)
        .repartition(num_cores)
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.least("_left", F.lit(chunk))))
    return chunks.withColumn("_copy", copy_index).drop(count_col, "_left", "_copy")
