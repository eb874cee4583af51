"""DuckDB SQL fragments that restate the value rules, for reference queries.

The job modules compose their reference SQL from these so every statement
reads the same rules: amounts, date layouts and whole-day differences.
"""


def amount(col: str) -> str:
    """Sales text -> DOUBLE, null for non-numbers, NaN and infinities."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({col}, "
            f"'\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) "
            f"THEN TRY_CAST({trimmed} AS DOUBLE) END)")


def money_sum(expr: str) -> str:
    """Exact decimal total of non-null amounts, 0 when none, as DOUBLE."""
    return f"CAST(COALESCE(SUM(CAST({expr} AS DECIMAL(38,10))), 0) AS DOUBLE)"


MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
YMD = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
YMDHMS = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _g(col: str, pattern: str, i: int) -> str:
    return f"CAST(regexp_extract({col}, '{pattern}', {i}) AS BIGINT)"


def timestamp(col: str) -> str:
    """Date text in the three delivery layouts -> TIMESTAMP."""
    return (f"(CASE WHEN regexp_full_match({col}, '{MDY}') THEN make_timestamp("
            f"{_g(col, MDY, 3)}, {_g(col, MDY, 1)}, {_g(col, MDY, 2)}, 0, 0, 0) "
            f"WHEN regexp_full_match({col}, '{YMD}') THEN make_timestamp("
            f"{_g(col, YMD, 1)}, {_g(col, YMD, 2)}, {_g(col, YMD, 3)}, 0, 0, 0) "
            f"WHEN regexp_full_match({col}, '{YMDHMS}') THEN make_timestamp("
            f"{_g(col, YMDHMS, 1)}, {_g(col, YMDHMS, 2)}, {_g(col, YMDHMS, 3)}, "
            f"{_g(col, YMDHMS, 4)}, {_g(col, YMDHMS, 5)}, {_g(col, YMDHMS, 6)}) END)")


def days(start: str, end: str) -> str:
    """Whole days from ``start`` to ``end``, rounded down."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

# Typed view of the raw rows shared by most reference queries.
TYPED_ROWS = (f"SELECT *, {amount('sales')} AS amount, {timestamp('order_date')} AS order_ts, "
              f"{timestamp('ship_date')} AS ship_ts FROM order_rows")

# Silver RFM anchored on 2025-01-01.
RFM_CTE = (f"rfm AS (SELECT customer_id, {days('max(order_ts)', AS_OF)} AS recency, "
           f"count(order_id) AS frequency, {money_sum('amount')} AS monetary "
           f"FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id)")

# Data-anchored RFM: recency to the latest order time of the whole table.
DATA_RFM_CTE = (f"drfm AS (SELECT customer_id, "
                f"{days('max(order_ts)', '(SELECT max(order_ts) FROM typed)')} AS recency, "
                f"count(*) AS frequency, {money_sum('amount')} AS monetary "
                f"FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id)")
