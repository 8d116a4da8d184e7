"""Tables replaced part by part."""

import pytest

from cabtrace.sources import dated

SCHEMA = "day date, n int"


def rows(df):
    return sorted((str(r.day), r.n) for r in df.collect())


def test_parts_change_while_others_stay(spark, scratch):
    table, make = f"{scratch}/t", lambda text: spark.sql(f"SELECT CAST(day AS DATE) day, n FROM VALUES {text} AS t(day, n)")
    assert dated.notes(spark, table) is None and not dated.exists(spark, table)
    with pytest.raises(FileNotFoundError):
        dated.read(spark, table)
    dated.replace(make("('2012-01-01', 1), ('2012-01-02', 2), ('2012-01-03', 3)"), table, "day")
    before = dated.read(spark, table)
    dated.replace(make("('2012-01-02', 20)"), table, "day", ["2012-01-02", "2012-01-03"], seen=7)
    assert rows(dated.read(spark, table)) == [("2012-01-01", 1), ("2012-01-02", 20)]
    assert rows(dated.read(spark, table, ["2012-01-01", "2012-01-03"])) == [("2012-01-01", 1)]
    assert dated.notes(spark, table) == {"seen": "7"} and dated.parts(spark, table) == ["2012-01-01", "2012-01-02"]
    # A reader that began before the change still gets the old rows.
    assert rows(before) == [("2012-01-01", 1), ("2012-01-02", 2), ("2012-01-03", 3)]
    dated.replace(spark.createDataFrame([], SCHEMA), table, "day")
    assert rows(dated.read(spark, table)) == [] and dated.read(spark, table).schema["n"].dataType.simpleString() == "int"


def test_failed_write_changes_nothing(spark, scratch):
    table = f"{scratch}/t"
    dated.replace(spark.sql("SELECT DATE'2012-01-01' day, 1 n"), table, "day")
    with pytest.raises(Exception, match="made to fail"):
        dated.replace(spark.sql("SELECT DATE'2012-01-01' day, raise_error('made to fail') n"), table, "day")
    assert rows(dated.read(spark, table)) == [("2012-01-01", 1)]
