"""Bitmaps of ids, which tell rows apart where they are, before or instead of a join that shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLOTS = 1 << 26  # bits; the bitmap has at most a 64th as many rows, about 16 MB


def _slot(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(SLOTS))


def bitmap(frame: DataFrame, slot: Column) -> DataFrame:
    """Which slots, from 0 below SLOTS, the rows take: columns `word`, below SLOTS / 64, and `bits`."""
    taken = frame.select(slot.alias("slot"))
    return taken.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))


def _taken(rows: DataFrame, slot: Column, taken: DataFrame) -> DataFrame:
    """Rows whose slot is in the bitmap, which is sent to all tasks."""
    found = rows.alias("rows").join(F.broadcast(taken).alias("taken"), F.shiftright(slot, 6) == F.col("taken.word"))
    return found.where(F.getbit("taken.bits", slot.bitwiseAND(F.lit(63)).cast("int")) == 1).select("rows.*")


def possible_members(rows: DataFrame, column: str, members: DataFrame, member_column: str) -> DataFrame:
    """Rows whose `column` may be among the members; certainly every row whose `column` is.

    The bitmap has the same bound whatever the number of members, so it is sent to all tasks
    and `rows` are not shuffled. With a billion members or more it lets most rows through; the
    join that follows decides in any case. Rows with a null in `column` are left out.
    """
    taken = bitmap(members.where(F.col(member_column).isNotNull()), _slot(F.col(member_column)))
    return _taken(rows.where(F.col(column).isNotNull()), _slot(F.col(column)), taken)


def members_only(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is among that of the members: the result of a semi-join.

    Whole numbers are looked up in a bitmap of themselves where they lie close enough together
    for it to have no more words than the one above, so `rows` are not shuffled. Others are joined.
    """
    if all(isinstance(frame.schema[column].dataType, T.IntegralType) for frame in (rows, members)):
        number = F.col(column).cast("long")
        taken = bitmap(members.where(F.col(column).isNotNull()), number).checkpoint()
        if taken.count() <= SLOTS // 64:
            return _taken(rows, number, taken)
    return rows.join(members, column, "left_semi")
