"""Table versions: every edit job writes the tables it changes into a folder of
its own and never over the folder it read from.

When all are written, a record in that folder says where each table lies, also
those that the job left alone or only added rows to. So the folder serves as
the next job's input, and a table that grows is never copied. A dataset appears
under its name only when it is complete: a job that was stopped can be started
again with the same folder and goes on where it ended."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

RECORD = "_tables.json"
SOURCE = "_source.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers present under ``base`` (folders named v000001, ...)."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def next_version_root(spark: SparkSession, base: str) -> str:
    """The folder for the next version under ``base``."""
    versions = list_versions(spark, base)
    return f"{base.rstrip('/')}/v{(versions[-1] + 1 if versions else 1):06d}"


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Have ``write`` fill a folder that gets the name ``path`` when it is complete; if there is one, leave it.

    What a stopped attempt left behind keeps a name that readers pass over."""
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        attempt = f"{target.getParent()}/_attempt-{uuid.uuid4().hex[:12]}-{target.getName()}"
        write(attempt)
        if not fs.rename(_fs(spark, attempt)[1], target):
            raise OSError(f"cannot give {attempt} the name {path}")
    return path


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to ``path``, by this run or by one before that was stopped later on."""
    write_once(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_note(spark: SparkSession, path: str):
    """The content of a small JSON file, or None."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content) -> None:
    """Write a small JSON file that readers never see half written."""
    fs, p = _fs(spark, path)
    attempt = _fs(spark, f"{path}.{uuid.uuid4().hex[:12]}")[1]
    stream = fs.create(attempt, False)
    stream.write(json.dumps(content, indent=1).encode())
    stream.close()
    fs.rename(attempt, p)


def table_locations(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Where each table of a folder lies: by its record, else the datasets in it."""
    known = read_note(spark, f"{root.rstrip('/')}/{RECORD}")
    if known is not None:
        return known
    fs, p = _fs(spark, root)
    paths = [status.getPath() for status in fs.listStatus(p)] if fs.exists(p) else []
    return {x.getName().removesuffix(".parquet"): [f"{root.rstrip('/')}/{x.getName()}"] for x in paths if x.getName().endswith(".parquet")}


def begin_version(spark: SparkSession, root: str, source_root: str, part: str = "") -> None:
    """Claim ``root`` for the tables that a job derives from ``source_root`` (and ``part`` of its changes).

    The same job may claim it again; another source is refused, as its rows would mix with those there."""
    if root.rstrip("/") == source_root.rstrip("/"):
        raise ValueError("a new table version must not be written over the version being read")
    source, note = [source_root.rstrip("/"), part], f"{root.rstrip('/')}/{SOURCE}"
    if read_note(spark, note) is None:
        write_note(spark, note, source)
    elif read_note(spark, note) != source:
        raise ValueError(f"{root} holds tables made from {read_note(spark, note)}")


def write_version(tables: Mapping[str, DataFrame], root: str, source_root: str, added: Mapping[str, DataFrame] | None = None) -> str:
    """Write ``tables`` anew and the rows that other tables get ``added``, then record where all tables lie.

    Tables of ``source_root`` that are not named stay where they are."""
    root = root.rstrip("/")
    spark = next(iter({**tables, **(added or {})}.values())).sparkSession
    begin_version(spark, root, source_root, (read_note(spark, f"{root}/{SOURCE}") or ["", ""])[1])
    if read_note(spark, f"{root}/{RECORD}") is None:
        places = table_locations(spark, source_root)
        for name, df in tables.items():
            places[name] = [write_once(spark, f"{root}/{name}.parquet", df.write.parquet)]
        for name, df in (added or {}).items():
            places[name] = [*places.get(name, []), write_once(spark, f"{root}/{name}.added.parquet", df.write.parquet)]
        write_note(spark, f"{root}/{RECORD}", places)
    return root


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_table(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """Table ``name`` of the newest version under ``base`` that holds it complete, or None."""
    for version in reversed(list_versions(spark, base)):
        path = f"{base.rstrip('/')}/v{version:06d}/{name}.parquet"
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return None
