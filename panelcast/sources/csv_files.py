"""CSV deliveries read by column name.

Files of one delivery may list their columns in different orders, or have
columns the others lack. Spark binds a declared schema by position, so files
are grouped by their header line and each group is read with the declared
types in its own order.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY = "\0"  # stands for two quotes while a file is parsed, since Spark takes an empty text for NULL
#: Quotes are doubled inside quoted fields; white space belongs to the value.
FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of a file, compressed or not, on any file system Spark reads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return tuple(name.strip() for name in next(csv.reader([line.lstrip("﻿")]), []))


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from CSV files, found by header name.

    ``paths`` name files, folders or patterns. An empty field is NULL, two
    quotes are an empty text. A column that a file lacks is NULL there;
    columns outside the schema are left out. Types are those declared.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    jvm = spark.sparkContext._jvm
    groups: dict[tuple[str, ...], list[str]] = {}
    for uri in spark.read.text(paths).inputFiles():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()
        groups.setdefault(_header(spark, file), []).append(file)

    declared = {f.name: f.dataType for f in schema}
    parts = []
    for header, files in groups.items():
        if not any(header):  # an empty file
            continue
        # Names outside the schema, or given twice, only keep their place.
        names = [name if name in declared and name not in header[:i] else f"_other_{i}" for i, name in enumerate(header)]
        own = T.StructType([T.StructField(name, declared.get(name, T.StringType())) for name in names])
        rows = spark.read.schema(own).options(**FORMAT, emptyValue=_EMPTY).csv(files)
        rows = rows.withColumns({n: F.when(F.col(n) != _EMPTY, F.col(n)).when(F.col(n).isNotNull(), "") for n, t in declared.items()
                                 if n in names and isinstance(t, T.StringType)})
        parts.append(rows.select(*(F.col(n) if n in names else F.lit(None).cast(t).alias(n) for n, t in declared.items())))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
