"""Reject reasons for unusual payloads, and decoding of the ones that are kept."""

import pytest

from clickhaven.operators import ingest
from clickhaven.schemas import MESSAGES

# Each payload is made up for the test; None is a missing payload.
CASES = [
    (None, "empty_payload"),
    ("", "empty_payload"),
    ("   ", "malformed_json"),
    ('{"messageId":5,', "malformed_json"),
    ("null", "malformed_json"),
    ("42", "malformed_json"),
    ('[{"messageId":7}]', "malformed_json"),
    ('{"timestamp":"5","location":"CA"}', "malformed_json"),
    ('{"timestamp":5,"location":"CA","quantity":"x"}', "malformed_json"),
    ('{"timestamp":5.0,"location":"CA"}', "malformed_json"),
    ('{"timestamp":5,"location":5}', "malformed_json"),
    ('{"timestamp":5,"location":"CA","quantity":3000000000}', "malformed_json"),
    ('{"timestamp":99999999999999999999,"location":"CA"}', "malformed_json"),
    ('{"timestamp":5,"location":"CA"} x', "malformed_json"),
    ('{"timestamp":5,"location":"CA"}}', "malformed_json"),
    ('{"timestamp":5,"location":"CA"}]', "malformed_json"),
    ('{"timestamp":5,"location":"CA"},{"timestamp":6}', "malformed_json"),
    ('{"location":"CA"}', "missing_timestamp"),
    ('{"timestamp":null,"location":"CA"}', "missing_timestamp"),
    ('{"timestamp":9223372036854775807,"location":"CA"}', "timestamp_out_of_range"),
    ('{"timestamp":-1,"location":"CA"}', "timestamp_out_of_range"),
    ('{"timestamp":95617584000000,"location":"CA"}', "timestamp_out_of_range"),
    ('{"timestamp":5}', "missing_location"),
    ('{"timestamp":5,"location":null}', "missing_location"),
    ('{"timestamp":5,"Location":"CA"}', "missing_location"),
    ('{"timestamp":5,"location":"CA","productId":3000000000}', "product_id_overflow"),
    ('{"timestamp":5,"location":"O\'X"}', None),
    ('{"timestamp":5,"location":"CA","x":1}', None),
    (' {"timestamp":95617583999999,"location":" ca\\t"} ', None),
    ('{"timestamp":5,"location":"CA","nested":{"a":[1,2]},"flag":true}', None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, 0, None, p) for i, (p, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, MESSAGES)
    return {r["msg_offset"]: r for r in ingest.decode_messages(messages).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_first_reason(decoded, i):
    payload, reason = CASES[i]
    assert decoded[i]["reason"] == reason, payload


def test_kept_values_are_exact(decoded):
    apostrophe = next(i for i, (p, _) in enumerate(CASES) if p and "O'X" in p)
    assert decoded[apostrophe]["location"] == "O'X"
    padded = next(i for i, (p, _) in enumerate(CASES) if p and " ca" in p)
    assert decoded[padded]["location"] == " ca\t"
    assert decoded[padded]["timestamp"] == 95617583999999
    extra = next(i for i, (p, _) in enumerate(CASES) if p and '"x":1' in p)
    assert decoded[extra]["messageId"] is None and decoded[extra]["parsed"]


def test_unparsed_rows_have_no_fields(decoded):
    for i, (_, reason) in enumerate(CASES):
        if reason in ("empty_payload", "malformed_json"):
            assert not decoded[i]["parsed"]
            assert decoded[i]["timestamp"] is None and decoded[i]["location"] is None


def test_valid_plus_rejected_equals_deliveries(spark):
    rows = [(i, 0, None, p) for i, (p, _) in enumerate(CASES)]
    raw, rejects = ingest.split_deliveries(spark.createDataFrame(rows, MESSAGES))
    assert raw.count() + rejects.count() == len(CASES)
    assert rejects.count() == sum(1 for _, r in CASES if r)
