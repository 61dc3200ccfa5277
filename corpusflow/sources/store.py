"""Small state files in any storage that Spark can write to (a local folder, HDFS, an object store).

Everything goes through Hadoop's file system API, so a path and a URI of the same folder are the same place
whatever the working directory of the driver.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _located(path: str):
    """The file system of a path, and the path in Hadoop's terms."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


def exists(path: str) -> bool:
    system, place = _located(path)
    return system.exists(place)


def names(path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    system, place = _located(path)
    return sorted(s.getPath().getName() for s in system.listStatus(place)) if system.exists(place) else []


def read_json(path: str):
    system, place = _located(path)
    stream = system.open(place)
    try:
        return json.loads(SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_json(path: str, value) -> None:
    """Write a new file so that readers see either all of it or nothing; a file of that name is replaced."""
    system, place = _located(path)
    _, draft = _located(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    stream = system.create(draft, True)
    stream.write(json.dumps(value).encode())
    stream.close()
    if system.exists(place):
        system.delete(place, False)
    if not system.rename(draft, place):
        raise OSError(f"{path} could not be written")


def committed(folder: str, kind: str, marker: str) -> list[int]:
    """Numbers of the ``<kind>=<number>`` folders that hold the file ``marker``, in order."""
    found = [n for n in names(folder) if n.startswith(f"{kind}=")]
    return sorted(int(n.split("=")[1]) for n in found if exists(f"{folder}/{n}/{marker}"))
