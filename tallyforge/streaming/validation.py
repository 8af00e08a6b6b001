"""Validate raw payment messages against the schema and business rules."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numbers import to_number
from tallyforge.functions.times import DAY, parse_iso_timestamp, seconds_between

VALID = "valid"
ERROR = "error"
MALFORMED = "malformed"
OPTIONAL_FIELDS = ("device_info", "failure_reason")
MOBILE_OPERATING_SYSTEMS = ("iOS", "Android")


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def _parse_string(value: Column) -> Column:
    return F.when(_is_string(value), value.cast("string"))


def _parse_number(value: Column) -> Column:
    return to_number(value.cast("string"))


def _parse_integer(value: Column) -> Column:
    return F.when(_parse_number(value) % 1 == 0, _parse_number(value).try_cast("int"))


def _parse_timestamp(value: Column) -> Column:
    return parse_iso_timestamp(value.cast("string"))


def _parse_numeric_map(value: Column) -> Column:
    entries = value.try_cast("map<string, string>")
    all_numeric = F.forall(
        F.map_values(entries), lambda entry: to_number(entry).isNotNull()
    )
    return F.when(all_numeric, entries.try_cast("map<string, double>"))


def _parse_string_map(value: Column) -> Column:
    all_strings = F.forall(
        F.map_values(value.try_cast("map<string, variant>")), _is_string
    )
    return F.when(all_strings, value.try_cast("map<string, string>"))


# Each parser converts a JSON value to the field's type, returning null on a type mismatch.
FIELD_PARSERS = {
    "transaction_id": _parse_string,
    "timestamp": _parse_timestamp,
    "customer_id": _parse_string,
    "merchant_id": _parse_string,
    "merchant_category": _parse_string,
    "payment_method": _parse_string,
    "amount": _parse_number,
    "location": _parse_numeric_map,
    "device_info": _parse_string_map,
    "status": _parse_string,
    "commission_type": _parse_string,
    "commission_amount": _parse_number,
    "vat_amount": _parse_number,
    "total_amount": _parse_number,
    "customer_type": _parse_string,
    "risk_level": _parse_integer,
    "failure_reason": _parse_string,
}


def _parse_json_payload(messages: DataFrame) -> DataFrame:
    """Parse the payload into a ``fields`` map, which is null unless the payload is exactly one JSON object.

    The parser ignores trailing content, so the payload is parsed as the first item of a two-item array to detect it.
    """
    items = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(",0]"))).try_cast(
        "array<variant>"
    )
    fields = F.when(
        F.array_size("items") == 2, F.get("items", 0).try_cast("map<string, variant>")
    )
    return (
        messages.withColumn("items", items).withColumn("fields", fields).drop("items")
    )


def _is_invalid_field(name: str) -> Column:
    parsed_is_null = F.col("payment")[name].isNull()
    if name not in OPTIONAL_FIELDS:
        return parsed_is_null
    raw_value = F.col("fields")[name]
    return parsed_is_null & raw_value.isNotNull() & ~F.is_variant_null(raw_value)


def validate_schema(messages: DataFrame) -> DataFrame:
    """Add a typed ``payment`` struct and a failure ``reason``, which is null for well-formed payloads."""
    fields = F.col("fields")
    payment = F.struct(
        *[parser(fields[name]).alias(name) for name, parser in FIELD_PARSERS.items()]
    )
    unknown_fields = F.array_except(F.map_keys(fields), F.lit(list(FIELD_PARSERS)))
    invalid_fields = F.concat_ws(
        ", ", *[F.when(_is_invalid_field(name), name) for name in FIELD_PARSERS]
    )
    reason = (
        F.when(fields.isNull(), "not a JSON object")
        .when(
            F.array_size(unknown_fields) > 0,
            F.concat(F.lit("unknown fields: "), F.array_join(unknown_fields, ", ")),
        )
        .when(
            invalid_fields != "",
            F.concat(F.lit("missing or unreadable fields: "), invalid_fields),
        )
    )
    return (
        _parse_json_payload(messages)
        .withColumn("payment", payment)
        .withColumn("reason", reason)
        .drop("fields")
    )


def get_rule_violations(
    payment: Column, received_at: Column, max_age: timedelta = DAY
) -> Column:
    """Return the error codes for a well-formed payment's business rule violations, in a fixed order."""
    expected_total = (
        payment["amount"] + payment["vat_amount"] + payment["commission_amount"]
    )
    age_seconds = seconds_between(payment["timestamp"], received_at)
    device = payment["device_info"]
    is_supported_os = F.coalesce(
        device["os"].isin(*MOBILE_OPERATING_SYSTEMS), F.lit(False)
    )
    violation_conditions = {
        "ERR_AMOUNT": expected_total != payment["total_amount"],
        "ERR_TIME": ~age_seconds.between(0, max_age.total_seconds()),
        "ERR_DEVICE": (payment["payment_method"] == "mobile")
        & (F.size(device) > 0)
        & ~is_supported_os,
    }
    return F.array_compact(
        F.array(
            *[
                F.when(condition, code)
                for code, condition in violation_conditions.items()
            ]
        )
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Validate each message and add its ``route``, plus business rule ``errors`` if it is well-formed."""
    is_well_formed = F.col("reason").isNull()
    errors = F.when(
        is_well_formed, get_rule_violations(F.col("payment"), F.col("received_at"))
    )
    route = (
        F.when(~is_well_formed, MALFORMED)
        .when(F.array_size("errors") > 0, ERROR)
        .otherwise(VALID)
    )
    return (
        validate_schema(messages)
        .withColumn("errors", errors)
        .withColumn("route", route)
    )
