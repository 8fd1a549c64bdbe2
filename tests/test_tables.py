from quillstat.operators import tables as T


def test_natural_joins_match_null_keys(spark):
    x = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (2, "c")], "k int, v string")
    y = spark.createDataFrame([(1, 10.0), (None, 20.0)], "k int, w double")
    got = {(r["k"], r["v"], r["w"]) for r in T.left_join_natural(x, y).collect()}
    assert got == {(1, "a", 10.0), (None, "b", 20.0), (2, "c", None)}
    assert T.left_join_natural(x, y).count() == 4
    anti = T.anti_join_natural(x, y.select("k"))
    assert [tuple(r) for r in anti.collect()] == [(2, "c"), (2, "c")]
    semi = T.semi_join_keys(x, spark.createDataFrame([(None,), (None,)], "k int"), ["k"])
    assert [tuple(r) for r in semi.collect()] == [(None, "b")]


def test_union_cast_and_impute(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2, 3.5)], "id int, d double")
    u = T.union_rows(a, b, a)
    assert u.count() == 3 and set(u.columns) == {"id", "s", "d"}
    raw = spark.createDataFrame([("4.5",), ("3,5x",), (None,)], "r string")
    cast = T.cast_columns(raw, {"r": "double"}, {"r": "rating"})
    assert [r["rating"] for r in cast.collect()] == [4.5, None, None]
    filled = T.impute_batch_mean(spark.createDataFrame([(1.0,), (None,), (3.0,)], "b double"), "b")
    assert [r["b"] for r in filled.collect()] == [1.0, 2.0, 3.0]
