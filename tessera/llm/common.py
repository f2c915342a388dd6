"""What the corpus operators share: word rules and written intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, scratch_path

#: Characters between words: space, tab, line feed, vertical tab, form feed and carriage return,
#: the same that ``bytes.split()`` takes.
SPACES = " \t\n\x0b\x0c\r"


def for_python(frame: DataFrame) -> DataFrame:
    """``frame``, with its session set to hand Python so few rows at once that very long texts fit a worker."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return frame


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` as a table in the shared scratch folder.

    What follows reads that table, so a lost executor costs the tasks it ran and not the steps before.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def held(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the checkpoint folder until nothing refers to it.

    It is for whole texts, which would fill the folder if they stayed as tables.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def words(text: Column) -> Column:
    """The words of a text as an array, empty for null."""
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once per row however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def constant(values: Iterable[object], kind: str) -> Column:
    """Numbers as one array constant, however many."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")
