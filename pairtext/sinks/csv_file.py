"""One CSV file per dataset, from which every value can be read back unchanged.

Null is an empty field and the empty string is ``""``. Fields with a comma, a quote or a line
break stand in quotes, with inner quotes doubled; nothing is trimmed or escaped otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairtext.sinks.single_file import write_single_file

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _quoted(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def _field(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    text = F.date_format(value, TIMESTAMP_FORMAT) if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)) else value.cast("string")
    return F.when(value.isNull(), "").when((text == "") | text.rlike('[,"\r\n]'), _quoted(text)).otherwise(text)


def write_csv_file(df: DataFrame, target: str) -> None:
    """``df`` as the only file in the folder ``target``, replacing what was there.

    The first record holds the column names, and records end at LF (see ``single_file``).
    """
    header = ",".join(f'"{name.replace(chr(34), chr(34) * 2)}"' for name in df.columns)
    lines = df.select(F.concat_ws(",", *[_field(f) for f in df.schema]).alias("line"))
    write_single_file(lines, target, _write_lines, first=df.sparkSession.range(1).select(F.lit(header).alias("line")))


def _write_lines(lines: DataFrame, target: str) -> None:
    lines.write.mode("overwrite").option("lineSep", "\n").text(target)
