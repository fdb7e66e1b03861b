"""Data-quality reports that sit beside the unfiltered layers: nothing here
changes what the layers hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.payload import MONEY_PARTS, PAYLOAD_FIELD_NAMES
from strata.functions.times import truncated_epoch_ms

# Rule names of the validation report, in report order.
VALIDATION_RULES = (
    "unparsed",
    "no_vendor",
    "bad_pickup",
    "dropoff_before_pickup",
    "negative_total",
    "total_mismatch",
)


def all_fields_null(fields=PAYLOAD_FIELD_NAMES):
    """True when every payload field of the row is null (nothing parsed)."""
    return reduce(lambda a, b: a & b, [F.col(f).isNull() for f in fields])


def rule_checks() -> dict[str, object]:
    """Each rule as a boolean column over a parsed trip row."""
    pickup = F.col("tpepPickupDateTime")
    dropoff = F.col("tpepDropoffDateTime")
    # Money is compared in decimal so that binary floating-point noise cannot
    # push a difference of exactly one cent over the limit.
    money = "decimal(20,6)"
    parts = [F.col(p).try_cast(money) for p in MONEY_PARTS]
    parts_present = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    parts_sum = reduce(lambda a, b: a + b, parts)
    total = F.col("totalAmount").try_cast(money)
    return {
        "unparsed": all_fields_null(),
        "no_vendor": F.col("vendorID").isNull(),
        "bad_pickup": pickup.isNotNull() & truncated_epoch_ms(pickup).isNull(),
        "dropoff_before_pickup": pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup),
        "negative_total": F.col("totalAmount") < 0,
        "total_mismatch": parts_present & total.isNotNull() & (F.abs(total - parts_sum) > F.lit(0.01).cast(money)),
    }


def validation_summary(trips: DataFrame) -> DataFrame:
    """One row per rule with the number of trips failing it (0 included).

    All rules are counted in one pass, then turned into rows.
    """
    checks = rule_checks()
    counts = trips.agg(*[F.count(F.when(checks[r], True)).alias(r) for r in VALIDATION_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in VALIDATION_RULES)
    return counts.selectExpr(f"stack({len(VALIDATION_RULES)}, {pairs}) as (rule, failing_rows)")


def payload_null_profile(trips: DataFrame) -> DataFrame:
    """For each payload field, how many trips leave it null; plus all rows."""
    counts = trips.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(F.col(f).isNull(), True)).alias(f) for f in PAYLOAD_FIELD_NAMES],
    )
    pairs = ", ".join(f"'{f}', `{f}`" for f in PAYLOAD_FIELD_NAMES)
    return counts.selectExpr(f"stack({len(PAYLOAD_FIELD_NAMES)}, {pairs}) as (field_name, null_rows)", "__rows as rows")


def schema_drift(bodies: DataFrame, known=PAYLOAD_FIELD_NAMES) -> DataFrame:
    """Top-level keys the payload schema does not know, with the number of
    messages carrying each and the schema key it matches ignoring case.

    ``bodies`` holds decoded ``body_text``; only bodies whose first JSON value
    is an object are inspected.
    """
    known_arr = F.array(*[F.lit(k) for k in known])
    keys = bodies.select(F.explode(F.array_distinct(F.json_object_keys("body_text"))).alias("key_name"))
    unknown = keys.where(~F.array_contains(known_arr, F.col("key_name")))
    counted = unknown.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
    variant = F.try_element_at(F.filter(known_arr, lambda k: F.lower(k) == F.lower(F.col("key_name"))), F.lit(1))
    return counted.select("key_name", "messages", variant.alias("case_variant_of"))


def bad_messages(parsed: DataFrame) -> DataFrame:
    """Messages whose body yields no payload field at all, with raw bytes."""
    return parsed.where(all_fields_null()).select("msg_id", "hub_partition", "enqueued_at", "body")
