from metricfold.functions.names import converted_name, template_split, upstream_name


def test_normalize_rules(spark):
    df = spark.createDataFrame([("regex./dev/null",), ("a b\tc",), ("é!x",), ("",)], "b string")
    out = {r.b: (r.u, r.c) for r in df.select("b", upstream_name("b").alias("u"), converted_name("b").alias("c")).collect()}
    assert out["regex./dev/null"] == ("regex_-dev-null", "regex___dev__null")
    assert out["a b\tc"] == ("a_b_c", "a_b_c")
    assert out["é!x"] == ("x", "x")
    assert out[""] == ("", "")


def test_template_most_specific_wins(spark):
    df = spark.createDataFrame([("cpu.idle.localhost",), ("cpu.busy.h1",), ("mem.free.bytes.x",), ("x",)], "b string")
    out = {r.b: r.t for r in df.select("b", template_split("b").alias("t")).collect()}
    assert (out["cpu.idle.localhost"].measurement, out["cpu.idle.localhost"].field) == ("cpu_idle", "value")
    assert out["cpu.idle.localhost"].tags == {"host": "localhost"}
    assert (out["cpu.busy.h1"].measurement, out["cpu.busy.h1"].field, out["cpu.busy.h1"].tags) == ("cpu", "busy", {"host": "h1"})
    assert (out["mem.free.bytes.x"].measurement, out["mem.free.bytes.x"].field) == ("mem_free", "bytes")
    assert (out["x"].measurement, out["x"].field) == ("x", "value")
