"""A temporary Derby database embedded in the Spark JVM. It opens no ports and writes no files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of an empty in-memory database and drop the database on exit."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:operations{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
