"""Exported working-copy folders read as one row per file.

Spark's own file sources skip empty files and names that start with '.' or
'_', which a working copy has.  So tasks list the folders themselves and read
every file byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import checkpoint_dir
from cairn.sources.files import open_folder

#: Entries that one task lists before it hands unread folders to others.
ENTRIES_PER_TASK = 20_000
#: Bytes of content that travel together.
BATCH_BYTES = 32 * 2**20


def list_files(spark: SparkSession, root: str, entries_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """(path, size) of every file under ``root``, whatever its name; paths are relative to it.

    Each round deals the folders not yet listed over all tasks.  A folder is
    listed whole by one task; links to folders are followed.
    """
    checkpoint_dir(spark)
    schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("folder", pa.bool_())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(root)
        for batch in batches:
            folders, seen = batch["path"].to_pylist(), 0
            while folders and seen < entries_per_task:
                found = files.get_file_info(fs.FileSelector(f"{base}/{folders.pop()}".rstrip("/")))
                seen += len(found)
                names = [f.path[len(base):].lstrip("/") for f in found]
                folders += [n for n, f in zip(names, found) if f.type == fs.FileType.Directory]
                rows = [{"path": n, "size": f.size, "folder": False}
                        for n, f in zip(names, found) if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_pylist([{"path": n, "size": None, "folder": True} for n in folders], schema)

    todo, rounds = spark.createDataFrame([("",)], "path string"), []
    while True:
        found = todo.mapInArrow(listed, "path string, size long, folder boolean").checkpoint()
        rounds.append(found.where(~F.col("folder")).select("path", "size"))
        todo = found.where("folder").select("path")
        if not todo.limit(1).count():
            return reduce(DataFrame.unionAll, rounds)
        todo = todo.repartition(spark.sparkContext.defaultParallelism, "path")


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """(relative_path, content, size) of every file under ``root``, empty and hidden ones too.

    Paths use '/' and keep all other characters; bytes are as stored.  The
    folder must be open to all tasks.
    """
    schema = pa.schema([("relative_path", pa.string()), ("content", pa.large_binary()), ("size", pa.int64())])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(root)
        for batch in batches:
            rows, held = [], 0
            for path in batch["path"].to_pylist():
                with files.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    data = stream.read()
                rows.append({"relative_path": path, "content": data, "size": len(data)})
                held += len(data)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = list_files(spark, root).repartition(spark.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(contents, "relative_path string, content binary, size long")
