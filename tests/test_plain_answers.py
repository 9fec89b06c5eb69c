"""Test that numeric history payloads parse in one pass and match per-element parsing."""

from pyspark.sql import functions as F

from wickline.operators import history

# These payloads are synthetic, and most are deliberately malformed.
NUMERIC_FIELDS_JSON = (
    '"high":2.5,"low":1,"open":1e0,"close":-0.0,"volumefrom":12345678901234567890123'
)
PLAIN = f'{{"time":86400,{NUMERIC_FIELDS_JSON},"volumeto":0.1,"note":"a\\"b"}}'
EDGE_CASE_VALUES = (
    "null",
    '"7"',
    '""',
    '"NaN"',
    "NaN",
    "1e400",
    "1.2e1",
    "true",
    "[1]",
    '{"a":1}',
)
EDGE_CASE_BARS = [
    *(
        f'{{"time":{value},{NUMERIC_FIELDS_JSON},"volumeto":3}}'
        for value in EDGE_CASE_VALUES
    ),
    *(
        f'{{"time":0,{NUMERIC_FIELDS_JSON},"volumeto":{value}}}'
        for value in EDGE_CASE_VALUES
    ),
    *(
        f'{{"time":0,{NUMERIC_FIELDS_JSON},"volumeto":3,"low":{value}}}'
        for value in EDGE_CASE_VALUES
    ),
    *EDGE_CASE_VALUES,
    f"[{PLAIN}]",
]


def answer(*bars: str) -> str:
    return f'{{"Data":{{"Data":[{",".join(bars)}]}}}}'


def create_payloads_df(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "payload_id int, body string")


def test_numeric_payload_skips_per_element_parsing(spark, monkeypatch):
    def fail_on_parse(element, fields):
        return F.from_json(F.raise_error(F.col(element)).cast("string"), fields)

    monkeypatch.setattr(history, "parse_element", fail_on_parse)
    bars = history.flatten_history(
        create_payloads_df(spark, [answer(PLAIN, PLAIN)])
    ).collect()
    assert [(bar.bar_no, bar.epoch_s, bar.high, bar.quote_volume) for bar in bars] == [
        (1, 86400, 2.5, 0.1),
        (2, 86400, 2.5, 0.1),
    ]


def test_flatten_history_matches_per_element_parsing(spark):
    valid_body = answer(PLAIN)
    bodies = [answer(PLAIN, edge_case, PLAIN) for edge_case in EDGE_CASE_BARS]
    bodies += [
        valid_body,
        answer(),
        None,
        "",
        valid_body[:-1],
        valid_body + "x",
        f"[{valid_body}]",
    ]
    bodies += [
        f'{{"Data":{{"Data":[{PLAIN}],"Data":[{edge_case}]}}}}'
        for edge_case in EDGE_CASE_VALUES
    ]
    payloads_df = create_payloads_df(spark, bodies)
    elements_df = payloads_df.withColumn(
        "elements", history._parse_bar_elements()
    ).drop("body")
    expected = sorted(map(repr, history.flatten_elements(elements_df).collect()))
    assert len(expected) > 3 * len(EDGE_CASE_BARS)
    assert sorted(map(repr, history.flatten_history(payloads_df).collect())) == expected
