"""Tables published as whole releases, and files landed exactly once.

A release maps table names to folders.  New tables are written to folders of
their own first.  Then one small record file, numbered one above the last,
makes them current.  Readers take the highest complete record, so they see the
tables before or after a release, never a mix, and a job that stops halfway
changes nothing.  Nothing is renamed, so this holds on object stores too.

A record also lists the source files whose rows a table received from it.
:func:`land` reads those lists and lands only files that are new.

One job at a time should publish below a root: of two that publish at once,
one fails.  Folders of earlier releases stay for readers that still use them
and may be cleared by age.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORDS = "_releases"


class ReleaseConflict(RuntimeError):
    """Another job published a release at the same time."""


@dataclass(frozen=True)
class Release:
    """``tables``: the folders of each table.  ``landed``: (path, length,
    modification time) of the files that this release added to a table.
    ``restarted``: tables whose earlier landed files no longer count."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    landed: dict[str, list[list]] = field(default_factory=dict)
    restarted: list[str] = field(default_factory=list)


def _at(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def releases(spark: SparkSession, root: str) -> list[Release]:
    """All complete releases below ``root``, oldest first."""
    folder, fs = _at(spark, f"{root}/{RECORDS}")
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        if status.getPath().getName().endswith(".json"):
            stream = fs.open(status.getPath())
            try:
                found.append(Release(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))))
            except json.JSONDecodeError:
                # Still being written, or left by a job that stopped.
                continue
            finally:
                stream.close()
    return sorted(found, key=lambda release: release.number)


def _next_number(spark: SparkSession, root: str) -> int:
    folder, fs = _at(spark, f"{root}/{RECORDS}")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(n.split(".")[0]) for n in names if n.endswith(".json")), default=0) + 1


def commit(
    spark: SparkSession,
    root: str,
    tables: dict[str, list[str]],
    landed: dict[str, list[list]] | None = None,
    restarted: list[str] | None = None,
) -> Release:
    """Make written folders the current ones of ``tables``; other tables of the
    last release stay as they are."""
    number = _next_number(spark, root)
    earlier = releases(spark, root)
    kept = earlier[-1].tables if earlier else {}
    release = Release(number, {**kept, **tables}, landed or {}, restarted or [])
    path, fs = _at(spark, f"{root}/{RECORDS}/{number:012d}.json")
    try:
        out = fs.create(path, False)
    except Py4JJavaError as error:
        raise ReleaseConflict(f"release {number} below {root} exists already") from error
    out.write(json.dumps(release.__dict__).encode())
    out.close()
    return release


def new_folder(root: str, name: str) -> str:
    return f"{root}/tables/{name}/{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> Release:
    """Write ``tables`` and make all of them current together."""
    folders = {name: new_folder(root, name) for name in tables}
    for name, table in tables.items():
        table.write.parquet(folders[name])
    return commit(spark, root, {name: [folder] for name, folder in folders.items()}, restarted=list(tables))


def published(spark: SparkSession, root: str, name: str, schema: StructType, release: Release | None = None) -> DataFrame:
    """A table of the given release, or of the current one."""
    release = release or releases(spark, root)[-1]
    return spark.read.schema(schema).parquet(*release.tables[name])


def source_files(spark: SparkSession, source: str) -> list[list]:
    """(path, length, modification time) of every data file below ``source``."""
    path, fs = _at(spark, source)
    listed, found = fs.listFiles(path, True), []
    while listed.hasNext():
        status = listed.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
    return sorted(found)


def land(spark: SparkSession, root: str, name: str, source: str, read: Callable[[list[str]], DataFrame]) -> Release:
    """Add the rows of all files below ``source`` that table ``name`` lacks.

    Run again, also after a stop, it leaves every file's rows in the table
    once.  If a landed file has changed since, or the table was published
    otherwise, it is landed anew from all files.  Files that are gone from
    ``source`` keep their rows until then.  A table can't begin without files.
    """
    earlier = releases(spark, root)
    folders = earlier[-1].tables.get(name, []) if earlier else []
    known: dict[str, list] = {}
    for release in earlier:
        if name in release.restarted:
            known = {}
        known |= {file[0]: file for file in release.landed.get(name, [])}
    files = source_files(spark, source)
    if not files and not folders:
        raise FileNotFoundError(f"no files to land below {source}")
    restart = not known or any(known.get(file[0], file) != file for file in files)
    new = files if restart else [file for file in files if file[0] not in known]
    if not new:
        return earlier[-1]
    folder = new_folder(root, name)
    read([file[0] for file in new]).write.parquet(folder)
    return commit(spark, root, {name: [folder] if restart else [*folders, folder]}, {name: new}, [name] if restart else [])
