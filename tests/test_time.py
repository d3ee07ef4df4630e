from pyspark.sql import functions as F

from metricfold.functions.timeutil import datetime_text_to_ns, rfc3339


def test_text_time_in_zones(spark):
    df = spark.createDataFrame([("2025-10-05 12:30:45",), ("2025-10-05 12:30:45.123456789",), ("nope",)], "t string")
    out = df.select(
        datetime_text_to_ns(F.col("t")).alias("utc"), datetime_text_to_ns(F.col("t"), "America/New_York").alias("ny")
    ).collect()
    assert out[0].utc == 1759667445 * 10**9 and out[0].ny == 1759681845 * 10**9
    assert out[1].utc == 1759667445 * 10**9 + 123456789
    assert out[2].utc is None


def test_rfc3339_precisions_and_offsets(spark):
    df = spark.createDataFrame([(1759667445 * 10**9,), (1759667445 * 10**9 + 123456789,)], "ns bigint")
    out = df.select(
        rfc3339(F.col("ns")).alias("ms"),
        rfc3339(F.col("ns"), "Asia/Shanghai").alias("sh"),
        rfc3339(F.col("ns"), "UTC", "ns").alias("n9"),
        rfc3339(F.col("ns"), "UTC", "us").alias("u6"),
    ).collect()
    assert out[0].ms == "2025-10-05T12:30:45.000Z"
    assert out[0].sh == "2025-10-05T20:30:45.000+08:00"
    assert out[1].n9 == "2025-10-05T12:30:45.123456789Z" and out[1].u6 == "2025-10-05T12:30:45.123456Z"
