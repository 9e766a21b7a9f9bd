"""Line parsing, tokenizing and response decoding on hand-made odd lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from eventide.functions.json import province_from_response
from eventide.functions.text import ascii_words, int32_field, split_tokens
from eventide.operators.ingest import parse_activity, parse_key_values, parse_numbers, parse_timed_values
from eventide.operators.text import tokenize, word_count, words

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def one_col(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_split_tokens_drops_trailing_empties_like_the_jvm(spark):
    df = one_col(spark, ["a,,b,,", ",a", ",,", "", "x"])
    got = [r[0] for r in df.select(split_tokens("line", ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["x"]]


def test_ascii_words_lower_case_and_drop_non_ascii(spark):
    df = one_col(spark, ["Héllo a_b 北京 x1", "Straße", "   ", "🙂🙂"])
    got = [r[0] for r in df.select(ascii_words("line")).collect()]
    assert got == [["h", "llo", "a_b", "x1"], ["stra", "e"], [], []]


def test_int32_field_accepts_padding_and_sign_only(spark):
    values = ["+7", " 7", "7 ", "\t-3\r", "", "x", "3.5", "1e3", "2147483648", "2147483647", "-2147483648", "99999999999"]
    got = [r[0] for r in one_col(spark, values).select(int32_field("line")).collect()]
    assert got == [7, 7, 7, -3, None, None, None, None, None, 2147483647, -2147483648, None]


def test_tokenize_positions_and_word_count_law(spark):
    lines = spark.createDataFrame([(1, "a,,b,,"), (2, ",a"), (3, ",,"), (4, ""), (5, "Kalo,kalo, kalo")], "line_id bigint, line string")
    toks = {(r["line_id"], r["pos"], r["token"]) for r in tokenize(lines, "line_id", "line", ",").collect()}
    assert toks == {(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (2, 2, "a"), (4, 1, ""),
                    (5, 1, "Kalo"), (5, 2, "kalo"), (5, 3, " kalo")}
    counts = {r["word"]: r["count"] for r in word_count(lines, "line", ",").collect()}
    assert counts == {"a": 2, "": 3, "b": 1, "Kalo": 1, "kalo": 1, " kalo": 1}
    assert sum(counts.values()) == len(toks)
    w = words(lines.where("line_id = 5"), "line_id", "line").collect()
    assert [(r["pos"], r["word"]) for r in w] == [(1, "kalo"), (2, "kalo"), (3, "kalo")]


def test_key_value_lines(spark):
    # made-up feed lines covering each rejection rule
    lines = ["x", "y,", "z,abc", "", "k, 3", "k,3 ", "Kestrel,1", " kestrel,2", "a,1,extra", "b,2147483648", "c,-4\r"]
    df = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)], "seq bigint, arrival_ts timestamp, line string")
    parsed = parse_key_values(df)
    got = [(r["key"], r["value"]) for r in parsed.valid.orderBy("seq").collect()]
    assert got == [("k", 3), ("k", 3), ("Kestrel", 1), (" kestrel", 2), ("a", 1), ("c", -4)]
    assert sorted(r["line"] for r in parsed.rejected.collect()) == sorted(["x", "y,", "z,abc", "", "b,2147483648"])


def test_number_lines(spark):
    lines = [" 7", "7 ", "", "x", "3.5", "2147483648", "+7", "1e3", "-20", "0"]
    df = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)], "seq bigint, arrival_ts timestamp, line string")
    parsed = parse_numbers(df)
    assert [r["value"] for r in parsed.valid.orderBy("seq").collect()] == [7, 7, 7, -20, 0]
    assert parsed.rejected.count() == 5


def test_geo_activity_lines_with_copies_and_dirt(spark):
    # made-up landed records; the first two rows are one record landed twice
    records = spark.createDataFrame(
        [
            (0, 0, T0, "u1,A1,2026-03-02 10:00:00,2,113.264,31.050"),
            (0, 0, T0, "u1,A1,2026-03-02 10:00:00,2,113.264,31.050"),
            (1, 0, T0, "  u2,a1007,t, 3 , 0.0,0.0\r"),
            (2, 0, T0, "u3,A2,t,2.0,1,1"),
            (3, 0, T0, "u4,A2,t,1,113.1,N/A"),
            (4, 0, T0, "u5,A2,t,1"),
            (5, 0, T0, None),
            (6, 0, T0, "u6,A3,t,-1,100.5,20.5,extra,more"),
            (0, 1, T0, ""),
        ],
        "offset bigint, partition int, kafka_ts timestamp, value string",
    )
    parsed = parse_activity(records, geo=True, dedupe=True)
    got = sorted((r["offset"], r["uid"], r["aid"], r["event_type"], r["lng"], r["lat"], r["province"], r["count"]) for r in parsed.valid.collect())
    assert got == [
        (0, "u1", "A1", 2, 113.264, 31.05, None, 1),
        (1, "u2", "a1007", 3, 0.0, 0.0, None, 1),
        (6, "u6", "A3", -1, 100.5, 20.5, None, 1),
    ]
    assert sorted((r["partition"], r["offset"]) for r in parsed.rejected.collect()) == [(0, 2), (0, 3), (0, 4), (1, 0)]


def test_activity_lines_keep_padded_and_empty_province(spark):
    records = spark.createDataFrame(
        [(0, 0, T0, "u1,A1,t,1,"), (1, 0, T0, "u1,A1,t,1, Zephyr Coast "), (2, 0, T0, "u1,A1,t,1")],
        "offset bigint, partition int, kafka_ts timestamp, value string",
    )
    got = sorted((r["offset"], r["province"], r["lng"]) for r in parse_activity(records).valid.collect())
    assert got == [(0, "", 0.0), (1, " Zephyr Coast", 0.0)]


def test_timed_lines(spark):
    records = spark.createDataFrame(
        [(0, 0, T0, "1772409604414,siabytos,9"), (1, 0, T0, "  1772409857146 ,Obob, 6\t"), (2, 0, T0, "1772409749,k,2"),
         (3, 0, T0, "1772409604414,k,99999999999"), (4, 0, T0, "abc,k,1"), (5, 0, T0, "1,k")],
        "offset bigint, partition int, arrival_ts timestamp, line string",
    )
    got = sorted((r["offset"], r["ts_ms"], r["key"], r["value"]) for r in parse_timed_values(records).valid.collect())
    assert got == [(0, 1772409604414, "siabytos", 9), (1, 1772409857146, "Obob", 6), (2, 1772409749, "k", 2)]
    ts = parse_timed_values(records).valid.where("offset = 0").select(F.unix_millis("ts")).first()[0]
    assert ts == 1772409604414


def test_province_from_response(spark):
    ok = '{"status":"1","regeocode":{"addressComponent":{"province":"云屿省","city":"x"}}}'
    rows = [
        (200, ok),
        (200, '{"regeocode":{"addressComponent":{"province":""}}}'),
        (500, ok),
        (None, None),
        (200, '{"regeocode":{}}'),
        (200, '{"status":"1"}'),
        (200, "<response><province>Stormholt</province></response>"),
        (200, '{"regeocode":{"addressComponent":{"province":[]}}}'),
        (429, ""),
        (200, '{"regeocode":{"addressComponent":{"province":" Northmere "}}}'),
    ]
    df = spark.createDataFrame(rows, "status int, body string")
    got = [r[0] for r in df.select(province_from_response("status", "body")).collect()]
    assert got == ["云屿省", "", None, None, None, None, None, None, None, " Northmere "]


def jvm_split(line: str, sep: str) -> list[str]:
    """Model of a JVM String.split(sep): trailing empty pieces dropped; '' gives ['']."""
    if line == "":
        return [""]
    pieces = line.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_split_tokens_matches_the_jvm_rule_on_generated_lines(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    collected: list[str] = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet=[",", " ", "a", "b", "\t", "é", "|"], max_size=12))
    def gather(line):
        collected.append(line)

    gather()
    lines = sorted(set(collected) | {"", ",", ",,", "a,,b,,", ",a", " ", "| |"})
    df = one_col(spark, lines)
    for sep in (",", " ", "|"):
        got = [r[0] for r in df.select(split_tokens("line", sep)).collect()]
        assert got == [jvm_split(line, sep) for line in lines], sep


def test_ascii_words_match_a_lower_then_findall_model(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    collected: list[str] = []

    @settings(max_examples=300, database=None)
    @given(st.text(alphabet=["a", "Z", "9", "_", " ", "-", "'", "É", "北", "ß", "\t"], max_size=14))
    def gather(line):
        collected.append(line)

    gather()
    lines = sorted(set(collected))
    got = [r[0] for r in one_col(spark, lines).select(ascii_words("line")).collect()]
    assert got == [re.findall(r"[a-z0-9_]+", line.lower()) for line in lines]
