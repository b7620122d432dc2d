"""The ad funnel: nine event flags and two money amounts, under two rule sets.

``requestmode`` is 1 for a request, 2 for an impression and 3 for a click;
``processnode`` says how far a request got (1 received, 2 valid, 3 eligible).
E means ``iseffective = 1`` and B means ``isbilling = 1``.

Two definitions are in use:

* ``"sql"`` -- the reporting rules.  A NULL operand makes a condition false.
* ``"vector"`` -- the older per-event helper rules.  Every NULL number reads as
  0; request flags need processnode in 1..3, a "win" is a bid with no ad order,
  impressions include clicks and the click count is always 0.

Each metric is a boolean ``Column`` per event; reports count them with
``count_if``, which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("sql", "vector")

# Flag name per event -> metric name in reports, in report order.
FLAG_METRICS: tuple[tuple[str, str], ...] = (
    ("raw_request", "raw_requests"),
    ("valid_request", "valid_requests"),
    ("ad_request", "ad_requests"),
    ("bid", "bids"),
    ("win", "wins"),
    ("impression", "impressions"),
    ("click", "clicks"),
    ("billed_impression", "billed_impressions"),
    ("billed_click", "billed_clicks"),
)
AMOUNTS: tuple[str, ...] = ("spend", "cost")
METRIC_NAMES: tuple[str, ...] = tuple(m for _, m in FLAG_METRICS) + AMOUNTS
FLAG_NAMES: tuple[str, ...] = tuple(f for f, _ in FLAG_METRICS)

# Columns the funnel reads; selecting only these lets the Parquet scan prune.
FUNNEL_INPUTS: tuple[str, ...] = (
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
)


def _num(name: str, rules: str) -> Column:
    c = F.col(name)
    return F.coalesce(c, F.lit(0)) if rules == "vector" else c


def flag_predicates(rules: str = "sql") -> dict[str, Column]:
    """Boolean condition per flag name under the given rule set."""
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, got {rules!r}")
    mode = _num("requestmode", rules)
    node = _num("processnode", rules)
    eff = _num("iseffective", rules) == 1
    bill = _num("isbilling", rules) == 1
    isbid = _num("isbid", rules) == 1
    iswin = _num("iswin", rules) == 1
    order = _num("adorderid", rules)
    if rules == "sql":
        return {
            "raw_request": (mode == 1) & (node >= 1),
            "valid_request": (mode == 1) & (node >= 2),
            "ad_request": (mode == 1) & (node == 3),
            "bid": eff & bill & isbid & (order != 0),
            "win": eff & bill & iswin,
            "impression": (mode == 2) & eff,
            "click": (mode == 3) & eff,
            "billed_impression": (mode == 2) & eff & bill,
            "billed_click": (mode == 3) & eff & bill,
        }
    return {
        "raw_request": (mode == 1) & node.isin(1, 2, 3),
        "valid_request": (mode == 1) & node.isin(2, 3),
        "ad_request": (mode == 1) & (node == 3),
        "bid": eff & bill & isbid,
        "win": eff & bill & isbid & (order == 0),
        "impression": mode.isin(2, 3) & eff,
        "click": F.lit(False),
        "billed_impression": mode.isin(2, 3) & eff & bill,
        "billed_click": (mode == 3) & eff & bill,
    }


def won_predicate(rules: str = "sql") -> Column:
    """An effective, billed, won event: the only kind that carries money."""
    return (
        (_num("iseffective", rules) == 1) & (_num("isbilling", rules) == 1) & (_num("iswin", rules) == 1)
    )


def amount_columns(rules: str = "sql") -> dict[str, Column]:
    """Per-event spend and cost: winprice and adpayment per mille on won events, else 0."""
    won = won_predicate(rules)
    return {
        "spend": F.when(won, F.coalesce(F.col("winprice"), F.lit(0.0)) / 1000).otherwise(F.lit(0.0)),
        "cost": F.when(won, F.coalesce(F.col("adpayment"), F.lit(0.0)) / 1000).otherwise(F.lit(0.0)),
    }


def event_flag_columns(rules: str = "sql") -> list[Column]:
    """Nine 0/1 int flags and the two amounts, named as per-event columns."""
    preds = flag_predicates(rules)
    cols = [F.when(preds[f], F.lit(1)).otherwise(F.lit(0)).alias(f) for f in FLAG_NAMES]
    amounts = amount_columns(rules)
    return cols + [amounts[a].alias(a) for a in AMOUNTS]


def funnel_aggregates(rules: str = "sql") -> list[Column]:
    """The eleven report metrics as aggregate expressions."""
    preds, amounts = flag_predicates(rules), amount_columns(rules)
    return [F.count_if(preds[f]).alias(m) for f, m in FLAG_METRICS] + [F.sum(amounts[a]).alias(a) for a in AMOUNTS]
