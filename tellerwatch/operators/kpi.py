"""Dashboard KPIs, rolled up from metrics rows. Ratios are always computed from sums, never from other ratios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerwatch.frames import explode_rows
from tellerwatch.functions import labels, alias_columns
from tellerwatch.functions.ratios import percent, ratio, sum_or_zero
from tellerwatch.functions.times import HOUR, floor_time
from tellerwatch.operators.running import SUM, running_totals
from tellerwatch.schemas import METRIC_TOTALS

_TOTAL, _FRAUD = METRIC_TOTALS[:2]
_NORMAL = f"{_TOTAL} - {_FRAUD}"

# The eight KPIs as (kind, numerator, denominator), in terms of the summed totals.
KPI_DEFINITIONS = {
    "total_transactions_count": ("count", _TOTAL, "1"),
    "fraud_transactions_count": ("count", _FRAUD, "1"),
    "fraud_transactions_pct": ("percent", _FRAUD, _TOTAL),
    "avg_detection_time": ("duration", "total_detection_time", _FRAUD),
    "avg_normal_amount": ("currency", "total_normal_amount", _NORMAL),
    "avg_fraud_amount": ("currency", "total_fraud_amount", _FRAUD),
    "normal_failed_pct": ("percent", "normal_failed_count", _NORMAL),
    "fraud_failed_pct": ("percent", "fraud_failed_count", _FRAUD),
}

# The dashboard card for each KPI, in the same order, as (title, caption, style class).
CARDS = (
    ("Total Transactions", "scored so far", ""),
    ("Fraudulent Transactions", "flagged so far", "fraud"),
    ("Fraudulent Transactions PCT", "share of all scored", "fraud"),
    ("AVG Detection Time", "between event and alert", ""),
    ("Normal Transactions AVG Amount", "mean normal payment", "normal"),
    ("Fraudulent Transactions AVG Amount", "mean flagged payment", "fraud"),
    ("Normal Transactions Failure PCT", "normal payments that failed", "normal"),
    ("Fraudulent Transactions Failure PCT", "flagged payments that failed", "fraud"),
)


def _sum_aggregates() -> list[Column]:
    return [
        F.count("*").alias("batches"),
        *(sum_or_zero(name).alias(name) for name in METRIC_TOTALS),
    ]


def _kpi_columns() -> list[Column]:
    columns = []
    for name, (kind, numerator, denominator) in KPI_DEFINITIONS.items():
        divide = percent if kind == "percent" else ratio
        columns.append(
            F.col(name)
            if kind == "count"
            else divide(numerator, F.expr(denominator)).alias(name)
        )
    return columns


def _grand_totals(metrics: DataFrame) -> DataFrame:
    return metrics.agg(*_sum_aggregates(), F.max("updated_at").alias("updated_at"))


def summary(metrics: DataFrame) -> DataFrame:
    """Return one row with the number of `batches`, the eight KPIs and the latest `updated_at`. Supports streaming."""
    return _grand_totals(metrics).select("batches", *_kpi_columns(), "updated_at")


def summary_json(kpis: DataFrame) -> DataFrame:
    """Serialize a summary as a JSON object in the `value` column, with 'N/A' for a missing timestamp."""
    updated_at = F.coalesce(
        labels.format_iso_timestamp("updated_at"), F.lit(labels.MISSING)
    ).alias("updated_at")
    return kpis.select(F.to_json(F.struct(*KPI_DEFINITIONS, updated_at)).alias("value"))


def hourly_trend(metrics: DataFrame) -> DataFrame:
    """Compute the KPIs for each UTC hour that has metrics."""
    hourly_totals = metrics.groupBy(
        floor_time("updated_at", HOUR).alias("hour_start")
    ).agg(*_sum_aggregates())
    return hourly_totals.select("hour_start", "batches", *_kpi_columns())


def running_history(metrics: DataFrame) -> DataFrame:
    """Compute the cumulative KPIs as of each metrics row."""
    totals = metrics.select("updated_at", *METRIC_TOTALS).fillna(0)
    return running_totals(
        totals, "updated_at", dict.fromkeys(METRIC_TOTALS, SUM)
    ).select("updated_at", *_kpi_columns())


def dashboard_cards(metrics: DataFrame) -> DataFrame:
    """Build the eight formatted dashboard cards, each with the time of the last update."""
    card_rows = []
    for number, (definition, card) in enumerate(
        zip(KPI_DEFINITIONS.values(), CARDS, strict=True), start=1
    ):
        (kind, numerator, denominator), (title, caption, style) = definition, card
        literals = {
            "card_no": number,
            "card_title": title,
            "card_unit": caption,
            "card_class": style,
            "kind": kind,
        }
        operands = {"top": F.expr(numerator), "bottom": F.expr(denominator)}
        card_rows.append(
            {**{name: F.lit(literal) for name, literal in literals.items()}, **operands}
        )
    kind = F.col("kind")
    value = (
        F.when(kind == "count", labels.format_count("top"))
        .when(kind == "percent", labels.format_percent("top", "bottom"))
        .when(kind == "currency", labels.format_currency("top", "bottom"))
        .otherwise(labels.format_duration("top", "bottom"))
    )
    last_updated = F.coalesce(
        labels.format_time_of_day("updated_at"), F.lit("Unknown")
    ).alias("last_updated")
    cards = _grand_totals(metrics).select(explode_rows(card_rows), "updated_at")
    return cards.select(
        "card_no",
        "card_title",
        value.alias("card_value"),
        "card_unit",
        "card_class",
        last_updated,
    )


def batch_labels(metrics: DataFrame) -> DataFrame:
    """Format each metrics row's own KPIs as dashboard labels."""
    return metrics.select(
        "updated_at",
        *alias_columns(
            total_label=labels.format_count(_TOTAL),
            fraud_pct_label=labels.format_percent(_FRAUD, _TOTAL),
            fraud_amount_label=labels.format_currency("total_fraud_amount", per=_FRAUD),
            detection_label=labels.format_duration("total_detection_time", per=_FRAUD),
            time_label=labels.format_time_of_day("updated_at"),
        ),
    )
