"""List folders through Spark's Hadoop file systems, reusing its URI schemes and credentials."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PAGE_ENTRIES = 50_000


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_files(spark: SparkSession, folder: str) -> Iterator[pa.Table]:
    """Yield pages of ``file_name``, ``size`` and ``modified_at`` for the files in ``folder``.

    Hidden and empty files are included. Each page is transferred from the JVM as one string per
    column, which avoids a Py4J call and a Python object per file.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    iterator_utils = spark._jvm.org.apache.commons.collections4.IteratorUtils
    statuses = iterator_utils.toList(
        iterator_utils.getIterator(file_system.listStatus(hadoop_path))
    )
    for offset in range(0, len(statuses), _PAGE_ENTRIES):
        page = statuses.subList(offset, min(offset + _PAGE_ENTRIES, len(statuses)))
        size, modified_ms, is_file = (
            _to_string_array(
                spark, _map_java_method(spark, page, "FileStatus", method_name)
            )
            for method_name in ("getLen", "getModificationTime", "isFile")
        )
        names = _map_java_method(
            spark,
            _map_java_method(spark, page, "FileStatus", "getPath"),
            "Path",
            "getName",
        )
        columns = {
            "file_name": _to_string_array(spark, names),
            "size": size.cast(pa.int64()),
            "modified_at": modified_ms.cast(pa.int64())
            .cast(pa.timestamp("ms"))
            .cast(pa.timestamp("us")),
        }
        yield pa.table(columns).filter(is_file.cast(pa.bool_()))


def _map_java_method(
    spark: SparkSession, values: JavaObject, hadoop_class: str, method_name: str
) -> JavaObject:
    """Call a no-argument method on each element of a Java list, entirely inside the JVM."""
    java_lang = spark._jvm.java.lang
    package = "org.apache.commons.collections4"
    parameter_types = spark.sparkContext._gateway.new_array(java_lang.Class, 0)
    getter = java_lang.Class.forName(f"org.apache.hadoop.fs.{hadoop_class}").getMethod(
        method_name, parameter_types
    )
    handle = java_lang.invoke.MethodHandles.publicLookup().unreflect(getter)
    transformer = java_lang.invoke.MethodHandleProxies.asInterfaceInstance(
        java_lang.Class.forName(f"{package}.Transformer"), handle
    )
    return getattr(spark._jvm, f"{package}.CollectionUtils").collect(
        values, transformer
    )


def _to_string_array(spark: SparkSession, values: JavaObject) -> pa.Array:
    joined = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").join(
        values, "/"
    )
    return pc.split_pattern(pa.array([joined]), "/").flatten()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
