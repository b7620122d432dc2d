"""Shared pieces of the DuckDB statements that restate reports as plain SQL.

Each report module keeps its own statement as a top-level constant beside the
report's code; tests run it over the same tables (as views named after them)
and compare.  These fragments are the eleven funnel metrics, written once.
"""

from __future__ import annotations

# The eleven funnel metrics under the SQL rules; NULL operands make a condition false.
FUNNEL_METRICS_SQL = """
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_requests,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS billed_impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS billed_clicks,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                    THEN coalesce(winprice, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
                    THEN coalesce(adpayment, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS cost
"""

# The same metrics under the older per-event helper rules; NULL numbers read as 0.
FUNNEL_METRICS_VECTOR_SQL = """
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3)) AS raw_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3)) AS valid_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS ad_requests,
  count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                   AND coalesce(isbid, 0) = 1) AS bids,
  count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1
                   AND coalesce(isbid, 0) = 1 AND coalesce(adorderid, 0) = 0) AS wins,
  count(*) FILTER (WHERE coalesce(requestmode, 0) IN (2, 3) AND coalesce(iseffective, 0) = 1) AS impressions,
  0::BIGINT AS clicks,
  count(*) FILTER (WHERE coalesce(requestmode, 0) IN (2, 3) AND coalesce(iseffective, 0) = 1
                   AND coalesce(isbilling, 0) = 1) AS billed_impressions,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1
                   AND coalesce(isbilling, 0) = 1) AS billed_clicks,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                    THEN coalesce(winprice, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
                    THEN coalesce(adpayment, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS cost
"""


def funnel_by(keys: str, source: str = "bid_log", where: str = "") -> str:
    """``SELECT keys, <eleven metrics> FROM source [WHERE ...] GROUP BY keys``."""
    cond = f"WHERE {where}" if where else ""
    return f"SELECT {keys},{FUNNEL_METRICS_SQL}FROM {source} {cond} GROUP BY {keys}"


_INT_RE = "[+-]?[0-9]+"
_DOUBLE_RE = "[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)[\\x00-\\x20]*"


def _lenient(field: str, kind: str) -> str:
    if kind == "int":
        return (f"CASE WHEN regexp_full_match({field}, '{_INT_RE}') "
                f"THEN coalesce(TRY_CAST({field} AS INTEGER), 0) ELSE 0 END")
    if kind == "double":
        bare = f"regexp_replace({field}, '^[\\x00-\\x20]+|[fFdD]?[\\x00-\\x20]*$', '', 'g')"
        return (f"CASE WHEN regexp_full_match({field}, '{_DOUBLE_RE}') "
                f"THEN coalesce(TRY_CAST({bare} AS DOUBLE), 0) ELSE 0 END")
    return field


def text_log_sql(columns: list[str], extra: str = "", lead: str = "") -> str:
    """A subquery typing the named log columns from accepted raw lines (lenient numbers)."""
    from bidscope.schema import LOG_COLUMNS

    kinds = {n: (i, k) for i, (n, k) in enumerate(LOG_COLUMNS)}
    sel = []
    for c in columns:
        pos, kind = kinds[c]
        sel.append(f"{_lenient(f'f[{pos + 1}]', kind)} AS {c}")
    extra_sel = f", {extra}" if extra else ""
    lead_sel = f"{lead}, " if lead else ""
    return (
        f"(SELECT {lead_sel}{', '.join(sel)}{extra_sel} FROM (SELECT *, string_split(line, ',') AS f FROM bid_log_text) "
        f"WHERE len(f) >= 85)"
    )
