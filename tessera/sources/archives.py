"""Named CSV members of zip archives, read as tables in parallel across archives.

Spark lists the archives and deals them out to tasks.  A task opens its archives
where they lie, on any file system that pyarrow knows, and reads only the wanted
members, in chunks, so an archive may be larger than memory.  Values come back as text and are cast to the declared schema by
Spark, so empty fields are null and quoted commas stay inside their field.
"""

from __future__ import annotations

import posixpath
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_ROWS = 50_000


def _opened(path: str) -> pa.NativeFile:
    """The file at ``path``, as Spark writes paths: with a scheme and without escapes."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return pa.OSFile("/" + rest.lstrip("/"))
    system, name = FileSystem.from_uri(f"{scheme}:{quote(rest)}")
    return system.open_input_file(name)


def _member_reader(member: str, columns: list[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _opened(path) as file, zipfile.ZipFile(file) as archive:
                    for info in archive.infolist():
                        if posixpath.basename(info.filename) != member:
                            continue
                        with archive.open(info) as handle:
                            chunks = pd.read_csv(
                                handle,
                                dtype=str,
                                keep_default_na=False,
                                na_values=[""],
                                chunksize=CHUNK_ROWS,
                                encoding="utf-8",
                            )
                            for chunk in chunks:
                                out = chunk.reindex(columns=columns)
                                out = out.astype(object).where(out.notna(), None)
                                out["_archive"] = path
                                yield out

    return read


def read_zip_member(spark: SparkSession, archives: str, member: str, schema: T.StructType) -> DataFrame:
    """Rows of every ``member`` CSV inside the zip archives matched by ``archives``."""
    columns = [f.name for f in schema.fields]
    text_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("_archive", T.StringType())]
    )
    files = spark.read.format("binaryFile").load(archives).select("path")  # contents stay unread
    text = files.mapInPandas(_member_reader(member, columns), text_schema)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
