"""Column expressions shared by the operators (all JVM-side built-ins)."""
from segmenta.functions.values import (
    AS_OF_DEFAULT,
    days_between,
    elapsed_days,
    parse_timestamp,
    sales_amount,
    money_total,
)
