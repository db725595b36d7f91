"""Make the package importable by Python workers.

Operators that run Python in tasks (HTML and CSV parsing, Unicode
normalization) need ``hirelens`` on the executors. The package is zipped in
memory once per application, written to the shared work folder through
Hadoop's FileSystem, and added with ``addPyFile``, which makes every executor
fetch it, as ``--py-files`` would.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import SparkSession

from hirelens.sources import fs
from hirelens.workspace import shared_root

_shipped: set[str] = set()


def _package_zip() -> bytes:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    path = f"{shared_root(spark)}/hirelens/pyfiles/{uuid.uuid4().hex}/hirelens.zip"
    fs.write_bytes(spark, path, _package_zip())
    sc.addPyFile(path)
    _shipped.add(app)
