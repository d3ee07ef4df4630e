import datetime as dt

from metricfold.sources import csv_upload

RECV = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def docs(spark, rows):
    return spark.createDataFrame(
        [(i, RECV, rule, body) for i, rule, body in rows], "payload_id bigint, received_at timestamp, rule string, body string"
    )


GOOD = ('[{"db":"a","stable":"m","device":"d1","ts":"2026-03-02 00:00:01.500","current":null,"voltage":18446744073709551615},'
        '{"db":"a","stable":"m","device":"d2","ts":"2026-03-02 00:00:02.000","current":1.5,"voltage":220,'
        '"phase":0.5,"location":"x\\u0000y","groupid":3}]')


def lines(spark, rows):
    return spark.createDataFrame(
        [(u, n, RECV, "db.t", text) for u, n, text in rows],
        "upload_id bigint, line_no int, received_at timestamp, target string, text string",
    )


def test_csv_quoting_nulls_and_rejection(spark):
    rows = [
        (1, 0, '2026-03-02 00:00:00.000,1,2.5,"a,""b"""'),
        (1, 1, '1772409600000,,,""'),
        (2, 0, "1772409600000,1,2.5,x"),
        (2, 1, "1772409600000,1,2.5"),
        (3, 0, "1772409600000,1,2.5," + "y" * 31),
        (4, 0, "1772409600000,3000000000,2.5,x"),
        (5, 0, "1772409600000,1,2.5,x,extra"),
        (6, 0, "1772409600000,1,2.5,x"),
        (6, 1, "1772409600000,1,2.5,x,extra"),
        (7, 2, "1772409600000,1"),
        (7, 0, "1772409600000,1,2.5,x"),
        (7, 1, "1772409600000,3000000000,2.5,x"),
    ]
    df = lines(spark, rows)
    ok = {(r.upload_id, r.line_no): r for r in csv_upload.csv_rows(df).collect()}
    assert set(ok) == {(1, 0), (1, 1), (5, 0)}
    assert ok[(1, 0)].n3 == b'a,"b"' and ok[(1, 0)].n1 == 1
    assert ok[(1, 1)].n1 is None and ok[(1, 1)].n2 is None and ok[(1, 1)].n3 == b""
    rej = {r.upload_id: r.reason for r in csv_upload.csv_rejects(df).collect()}
    assert rej == {2: "too_few_columns", 3: "n3_too_long", 4: "bad_n1", 6: "unequal_width", 7: "bad_n1"}
    co = {(r.upload_id, r.line_no): r for r in csv_upload.coerced(df).collect()}
    assert co[(4, 0)].ok is False and co[(4, 0)].n1 is None and co[(4, 0)].n2 == 2.5
