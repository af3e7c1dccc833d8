"""One text file per entity, under names that any file system takes.

A file is named by its entity id in an escaped form that ``read_entity_files`` turns
back: letters, digits, ``-``, ``*`` and inner ``_`` and ``.`` stay, every other byte
becomes ``=`` and two hexadecimal digits, and names too long for a file system are cut
into folders. So ids with slashes, spaces, accents or a leading dot survive, and no
file is taken for a hidden one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.sinks import fs

#: Longest part of a path that one folder or file name holds.
NAME_BYTES = 200
EMPTY_NAME = "="
CUT = "=/="


def disk_name(name: Column) -> Column:
    """The path of an entity's file below its folder."""
    escaped = F.translate(F.replace(F.url_encode(name), F.lit("+"), F.lit("%20")), "%", "=")
    visible = F.when(escaped.startswith("_"), F.concat(F.lit("=5F"), F.substring(escaped, 2, 1 << 30))).when(
        escaped.startswith("."), F.concat(F.lit("=2E"), F.substring(escaped, 2, 1 << 30))
    ).otherwise(escaped)
    return F.when(name == "", EMPTY_NAME).otherwise(F.regexp_replace(visible, f"(.{{{NAME_BYTES}}})(?=.)", f"$1{CUT}"))


def entity_name(path: Column) -> Column:
    """The entity id that ``disk_name`` gave this path; other names stay as they are."""
    escaped = F.replace(path, F.lit(CUT), F.lit(""))
    for sign, code in (("%", "%25"), ("+", "%2B"), ("=", "%")):
        escaped = F.replace(escaped, F.lit(sign), F.lit(code))
    plain = F.try_url_decode(escaped)
    return F.when(path == EMPTY_NAME, "").otherwise(F.coalesce(plain, path))


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, as tasks reach it, and the path on it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return arrow_fs.FileSystem.from_uri(path)


def write_entity_files(files: DataFrame, path: str) -> int:
    """Write each row of ``files`` (file_name, body) as one UTF-8 file below ``path``, holding the
    body byte for byte, and return their number. ``path`` must not exist, names must be unique
    and not null; a null body counts as empty.

    Tasks write under a passing name and rename the whole file, so one that runs twice leaves
    no partial file. The marker ``_SUCCESS`` follows when all files are there."""
    if fs.exists(files.sparkSession, path):
        raise FileExistsError(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(path)
        made = set()
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                target = f"{folder}/{name.as_py()}"
                parent, _, last = target.rpartition("/")
                if parent not in made:
                    system.create_dir(parent, recursive=True)
                    made.add(parent)
                passing = f"{parent}/_{uuid.uuid4().hex}"
                with system.open_output_stream(passing) as out:
                    out.write(body.as_py())
                system.move(passing, f"{parent}/{last}")
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    rows = files.select(disk_name(F.col("file_name")).alias("name"), F.encode(F.coalesce("body", F.lit("")), "UTF-8").alias("body"))
    written = rows.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0
    system, folder = file_system(path)
    system.create_dir(folder, recursive=True)
    system.open_output_stream(f"{folder}/_SUCCESS").close()
    return written
