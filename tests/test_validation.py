import pytest

from tallyforge.sources import schemas
from tallyforge.streaming.validation import route_messages
from tests.builders import NOON, payload, payment, table
from tests.support import collect_records

SECONDS_PER_DAY = 86_400


def make_message(seconds=0, without=(), **overrides):
    return payload(payment("a", seconds, **overrides), without)


# All payloads are synthetic, and most are intentionally invalid.
WELL_FORMED_CASES = {
    "plain": (make_message(), []),
    "unknown category": (make_message(merchant_category="charity"), []),
    "numbers as strings": (
        make_message(amount="100", risk_level="2", location={"lat": "35.5"}),
        [],
    ),
    "whole risk with a point": (make_message(risk_level=2.0), []),
    "optional fields absent": (
        make_message(without=("device_info", "failure_reason")),
        [],
    ),
    "empty objects": (make_message(location={}, device_info={}), []),
    "several lines": (make_message().replace(", ", ",\n") + "\n", []),
    "time without zone": (make_message(timestamp="2024-12-02T11:00:00.5"), []),
    "exactly a day old": (make_message(-SECONDS_PER_DAY), []),
    "a microsecond older": (make_message(-SECONDS_PER_DAY - 1e-6), ["ERR_TIME"]),
    "in the future": (make_message(1e-6), ["ERR_TIME"]),
    "wrong total": (make_message(total_amount=111.01), ["ERR_AMOUNT"]),
    "device without system": (
        make_message(device_info={"colour": "red"}),
        ["ERR_DEVICE"],
    ),
    "unknown system at a till": (
        make_message(device_info={"os": "Windows"}, payment_method="pos"),
        [],
    ),
    "everything": (
        make_message(5, amount=1, device_info={"os": "ios"}),
        ["ERR_AMOUNT", "ERR_TIME", "ERR_DEVICE"],
    ),
}
MALFORMED_CASES = {
    "null": (None, "JSON object"),
    "empty": ("", "JSON object"),
    "cut off": (make_message()[:-1], "JSON object"),
    "in a list": (f"[{make_message()}]", "JSON object"),
    "trailing text": (make_message() + " x", "JSON object"),
    "two objects": (f"{make_message()},{make_message()}", "JSON object"),
    "single quotes": (make_message().replace('"', "'"), "JSON object"),
    "extra field": (make_message(channel=None), "channel"),
    "no amount": (make_message(without=("amount",)), "amount"),
    "null customer": (make_message(customer_id=None), "customer_id"),
    "number for text": (make_message(merchant_id=7), "merchant_id"),
    "boolean for number": (make_message(vat_amount=True), "vat_amount"),
    "unreadable number": (make_message(amount="1,000 IRR"), "amount"),
    "fractional risk": (make_message(risk_level=1.5), "risk_level"),
    "text for place": (make_message(location="Tehran"), "location"),
    "null coordinate": (make_message(location={"lat": None}), "location"),
    "number in device": (make_message(device_info={"os": 17}), "device_info"),
    "list for device": (make_message(device_info=[]), "device_info"),
    "number for reason": (make_message(failure_reason=3), "failure_reason"),
    "impossible day": (make_message(timestamp="2024-02-30T10:00:00Z"), "timestamp"),
    "date only": (make_message(timestamp="2024-12-02"), "timestamp"),
    "other zone": (make_message(timestamp="2024-12-02T10:00:00+01:00"), "timestamp"),
}


@pytest.fixture(scope="module")
def routed(spark):
    cases = WELL_FORMED_CASES | MALFORMED_CASES
    rows = [
        {"msg_key": name, "received_at": NOON, "payload": text}
        for name, (text, _) in cases.items()
    ]
    routed_df = route_messages(
        table(spark, schemas.MESSAGES_SCHEMA, rows).repartition(2)
    )
    return {row["msg_key"]: row for row in collect_records(routed_df)}


@pytest.mark.parametrize("case", WELL_FORMED_CASES)
def test_business_rules(routed, case):
    _, errors = WELL_FORMED_CASES[case]
    assert (routed[case]["route"], routed[case]["errors"]) == (
        "error" if errors else "valid",
        errors,
    )


@pytest.mark.parametrize("case", MALFORMED_CASES)
def test_malformed_messages_include_rejection_reason(routed, case):
    assert (routed[case]["route"], routed[case]["errors"]) == ("malformed", None)
    assert MALFORMED_CASES[case][1] in routed[case]["reason"]
