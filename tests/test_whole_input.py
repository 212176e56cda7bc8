"""Nothing of the input is lost: other splits, wide files, marks, partial models, odd white space."""

from pyspark.sql import functions as F

from pairtext.functions import text
from pairtext.plans import quality
from pairtext.sources.csv_files import parse_exports_line_mode


def test_line_mode_equals_the_csv_reader(spark, tmp_path):
    body = "﻿id,article,highlights,desk,section\n1,a,b,c,d\n2,e,,f,g\n"  # made up for the test
    (tmp_path / "f.csv").write_text(body, encoding="utf-8")
    files = spark.createDataFrame([("f.csv", "train", body)], "file_name string, split string, body string")
    columns = ["id", "article", "highlights", "section"]
    got = parse_exports_line_mode(files).select(*columns).orderBy("id").collect()
    want = spark.read.csv(str(tmp_path / "f.csv"), header=True).select(*columns).orderBy("id").collect()
    assert got == want and got[0].section == "d" and got[1].id == "2"


def test_patterns_cover_the_whole_value(spark):
    rows = spark.createDataFrame([("a" * 40, " \n"), ("a" * 40 + "\n", "\u0085")], "id string, t string")
    found = rows.select(F.col("id").rlike(quality.PAIR_ID_PATTERN).alias("ok"), text.is_blank("t").alias("blank"))
    assert [tuple(r) for r in found.collect()] == [(True, True), (False, False)]
