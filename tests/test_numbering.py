from pyspark.sql import functions as F

from tablelens.operators.numbering import number_rows


def test_numbers_follow_the_order_within_each_group(spark):
    rows = [(None if i % 7 == 0 else f"g{min(i % 5, 2)}", (i * 37) % 500, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, v long, `a.b` long").repartition(5)
    got = number_rows(df, ["g"], [F.col("v").desc(), F.col("`a.b`")], "n").collect()
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((-v, i))
    expected = {i: (n, len(members)) for members in groups.values() for n, (_, i) in enumerate(sorted(members))}
    assert {r["a.b"]: (r["n"], r["n_of"]) for r in got} == expected


def test_one_group_many_tasks_and_no_rows(spark):
    got = number_rows(spark.range(5000).repartition(8), [], [F.col("id").desc()])
    assert got.where("position <> 4999 - id or position_of <> 5000").isEmpty()
    assert got.count() == 5000
    assert number_rows(spark.range(0), [], [F.col("id")]).count() == 0
