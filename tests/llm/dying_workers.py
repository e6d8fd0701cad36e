"""Write the same shards twice: once without failures, and once with each task's first attempt crashing mid-file.

Runs as a separate process because the shared test session does not retry failed tasks.
"""

import os
import sys
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext

from postings_mart.llm.common import shards
from postings_mart.session import start_session


def lines(
    batches: Iterator[pa.RecordBatch], deaths: Path | None
) -> Iterator[shards.RecordBlock]:
    task_context = TaskContext.get()
    for index, row_id in enumerate(
        row_id for batch in batches for row_id in batch["id"].to_pylist()
    ):
        if deaths and index == 35 and task_context.attemptNumber() == 0:
            (deaths / f"died-{task_context.partitionId()}").touch()
            os._exit(1)
        yield shards.RecordBlock(b"%9d\n" % row_id, 1, 1, row_id, row_id)


if __name__ == "__main__":
    folder = Path(sys.argv[1])
    spark = start_session(
        "local[2,3]", {"spark.checkpoint.dir": str(folder / "scratch")}
    )
    for name, deaths in ("calm", None), ("troubled", folder):
        file_format = shards.FileFormat(
            ".txt", str.encode, partial(lines, deaths=deaths)
        )
        shards.write_shards(
            spark.range(100, numPartitions=2),
            str(folder / name),
            file_format,
            max_file_bytes=220,
        )
