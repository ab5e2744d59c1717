"""Which folders make up a table: a small file that is replaced in one step.

Jobs that rewrite part of a table write new folders first and then commit a new
manifest that names them. Readers take the newest manifest, so they see the table
before or after the change, never between, and a job that stops early leaves
nothing but folders that no manifest names. Old folders stay until the store's
operator retires them. One job at a time may commit to a table.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from haulage.session import filesystem

NAME = "manifest-"


def committed(spark: SparkSession, folder: str) -> dict:
    """Content of the newest manifest in ``folder``; empty when there is none."""
    fs, place = filesystem(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []
    newest = max((n for n in names if n.startswith(NAME)), default=None)
    if newest is None:
        return {}
    stream = fs.open(filesystem(spark, f"{folder}/{newest}")[1])
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def commit(spark: SparkSession, folder: str, content: dict) -> None:
    """Make ``content`` the newest manifest; it appears whole or not at all."""
    number = committed(spark, folder).get("number", 0) + 1
    fs, draft = filesystem(spark, f"{folder}/.draft-{number:012d}")
    stream = fs.create(draft, True)
    try:
        stream.write(bytearray(json.dumps({**content, "number": number}).encode()))
    finally:
        stream.close()
    target = filesystem(spark, f"{folder}/{NAME}{number:012d}")[1]
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job has committed to {folder}")
