"""Payment validation rules, as constants and column expressions over the transaction fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerwatch.functions.money import is_finite

# Expected values from the payment source: types with their expected share in percent, statuses, the
# account format, the two amount bands (inclusive bounds) and the minimum run length of a burst.
EXPECTED_TYPE_PCT = {
    "transfer": 30.0,
    "payment": 25.0,
    "deposit": 15.0,
    "purchase": 20.0,
    "donation": 10.0,
}
COMPLETED = "completed"
FAILED = "failed"
ACCOUNT_PATTERN = r"\Aaccount-[0-9]{6,}\z"
NORMAL_AMOUNTS = (10.0, 5000.0)
HIGH_AMOUNTS = (5001.0, 10000.0)
BURST_LENGTH = 3

OTHER_TYPE = "other"


def has_status(status: str) -> Column:
    """Check whether the transaction status is exactly `status`; never null."""
    return F.equal_null("transaction_status", F.lit(status))


def failed_flag() -> Column:
    """Return 1 for a failed transaction, otherwise 0."""
    return has_status(FAILED).cast("int")


def has_id() -> Column:
    """Check whether the transaction has a non-empty id; never null."""
    return F.coalesce(F.col("transaction_id") != "", F.lit(False))


def type_group(known_types: Sequence[str] = tuple(EXPECTED_TYPE_PCT)) -> Column:
    """Return the transaction type if it is in `known_types`, otherwise 'other'."""
    transaction_type = F.col("transaction_type")
    return F.when(transaction_type.isin(*known_types), transaction_type).otherwise(
        OTHER_TYPE
    )


def amount_band(
    normal_range: tuple[float, float] = NORMAL_AMOUNTS,
    high_range: tuple[float, float] = HIGH_AMOUNTS,
) -> Column:
    """Classify the amount as 'normal', 'high', 'out_of_range' or, if null or non-finite, 'unusable'."""
    amount = F.col("transaction_amount")
    return (
        F.when(amount.between(*normal_range), "normal")
        .when(amount.between(*high_range), "high")
        .when(is_finite(amount), "out_of_range")
        .otherwise("unusable")
    )


def rule_violation_conditions(repeated_id: Column) -> dict[str, Column]:
    """Map each validation rule, in reporting order, to a non-null condition that is true when a row violates it.

    Duplicate ids cannot be detected from a single row, so the caller supplies that condition as `repeated_id`.
    """

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    sender = F.col("sender_account")
    receiver = F.col("receiver_account")
    return {
        "missing_id": ~has_id(),
        "repeated_id": repeated_id,
        "missing_time": F.isnull("transaction_timestamp"),
        "bad_amount": is_not_true(
            F.col("transaction_amount").between(NORMAL_AMOUNTS[0], HIGH_AMOUNTS[1])
        ),
        "bad_sender": is_not_true(sender.rlike(ACCOUNT_PATTERN)),
        "bad_receiver": is_not_true(receiver.rlike(ACCOUNT_PATTERN)),
        "self_transfer": (sender == receiver).eqNullSafe(True),
        "unknown_type": is_not_true(F.col("transaction_type").isin(*EXPECTED_TYPE_PCT)),
        "unknown_status": is_not_true(
            F.col("transaction_status").isin(COMPLETED, FAILED)
        ),
    }
