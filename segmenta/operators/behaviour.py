"""What customers do over time and within an order: cohort retention and products bought together."""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.functions.values import money_total, parse_timestamp, sales_amount
from segmenta.operators.indexing import with_dense_index
from segmenta.session import staged_table

SCORE_BLOCK = 1 << 16, 512  # customers and products that a task scores
CUSTOMERS = 1024  # whose scores it holds at once
HOLDINGS = 1 << 14  # owned products whose shares it holds at once


def cohort_retention(df: DataFrame) -> DataFrame:
    """Customers of each first-order month that buy in every later month, and what they spend.

    Rows without a customer or an order date are left out.  Sales are reduced to
    one row per customer and month before anything else, so a customer with very
    many rows costs no more than its months.  Months without buyers are kept, up
    to the latest order month.
    """
    month = F.trunc(F.to_date(parse_timestamp("order_date")), "month")
    monthly = (df.where(F.col("customer_id").isNotNull())
               .select("customer_id", month.alias("month"), sales_amount("sales").alias("_s"))
               .where(F.col("month").isNotNull())
               .groupBy("customer_id", "month").agg(money_total("_s").alias("sales")))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = staged_table(placed.groupBy("cohort_month", "month")
                         .agg(F.count(F.lit(1)).alias("active"), money_total("sales").alias("sales")), "cohort-cells")
    latest = F.lit(cells.agg(F.max("month")).first()[0]).cast("date")
    grid = (cells.where(F.col("month") == F.col("cohort_month"))
            .select("cohort_month", F.col("active").alias("customers"),
                    F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("month")))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    active = F.coalesce("active", F.lit(0).cast("bigint"))
    return (grid.join(cells, ["cohort_month", "month"], "left")
            .select("cohort_month", since.alias("months_since"), "customers", active.alias("active"),
                    (active / F.col("customers")).alias("retention"), F.coalesce("sales", F.lit(0.0)).alias("sales")))


def bought_together(df: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do.

    An order holds a product once, however many rows it has; rows without an
    order or a product are left out.  Pairs are formed within one order only.
    """
    held = staged_table(df.where("order_id is not null and product_id is not null")
                        .select("order_id", "product_id").distinct(), "order-products")
    orders = held.agg(F.count_distinct("order_id")).first()[0]
    sold = staged_table(held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n")), "product-orders")
    one = held.select("order_id", F.col("product_id").alias("product_a"))
    two = held.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (one.join(two, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "orders", (F.col("orders") / F.col("n_a")).alias("confidence_a_b"),
                    (F.col("orders") / F.col("n_b")).alias("confidence_b_a"),
                    (F.col("orders") * F.lit(float(orders)) / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def _flat(baskets: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Customer, by position, and product of everything that is held."""
    return np.repeat(np.arange(len(baskets)), baskets["owned"].map(len)), np.concatenate(baskets["owned"].to_list())


def _packed(owned: np.ndarray, cells: np.ndarray) -> list[tuple]:
    return [(o, at, row[at]) for o, row in zip(owned, cells.reshape(len(owned), -1)) if len(at := np.flatnonzero(row))]


def _held_together(width: int):
    """For each product, how many customers of a block also hold each product of a column of ``width``."""
    def run(key: tuple, baskets: pd.DataFrame) -> pd.DataFrame:
        customer, product = _flat(baskets)
        inside = product // width == key[1]
        members, n = product[inside] % width, np.bincount(customer[inside], minlength=len(baskets))
        ends, order, found = np.cumsum(n), np.argsort(product, kind="stable"), []
        for first in range(0, len(order), HOLDINGS):
            some = order[first:first + HOLDINGS]
            owned, line = np.unique(product[some], return_inverse=True)
            who = customer[some]
            pairs = np.repeat(line * width, n[who])
            pairs += members[np.arange(len(pairs)) + np.repeat(ends[who] - np.cumsum(n[who]), n[who])]
            found += _packed(owned, np.bincount(pairs, minlength=len(owned) * width))
        return pd.DataFrame(found, columns=["owned", "products", "both"]).assign(column=key[1])
    return run


def _added_up(width: int):
    """Counts of all blocks of customers together."""
    def run(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        owned, line = np.unique(parts["owned"], return_inverse=True)
        cells = np.zeros(len(owned) * width, np.int64)
        for at, products, both in zip(line * width, parts["products"], parts["both"]):
            cells[at + products] += both
        return pd.DataFrame(_packed(owned, cells), columns=["owned", "products", "both"]).assign(column=key[0])
    return run


def _best_of_block(most: int, width: int):
    def run(key: tuple, baskets: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"customer_id": [], "product": [], "score": []})]
        if baskets.empty or shares.empty:
            return found[0]
        low, shares = key[1] * width, shares.sort_values("owned")
        known, lengths = shares["owned"].to_numpy(), shares["products"].map(len).to_numpy()
        ends, target, values = np.cumsum(lengths), np.concatenate(shares["products"].to_list()), np.concatenate((shares["both"] / shares["buyers"]).to_list())

        def table(rows: np.ndarray) -> np.ndarray:
            """Shares of all products of the block, a line for each of the ``rows`` of owned products."""
            n = lengths[rows]
            line = np.repeat(np.arange(len(rows)), n)
            at = np.arange(len(line)) + np.repeat(ends[rows] - np.cumsum(n), n)
            out = np.zeros((len(rows), width))
            out[line, target[at]] = values[at]
            return out

        everything = table(np.arange(len(known))) if len(known) <= HOLDINGS else None
        for first in range(0, len(baskets), CUSTOMERS):
            some = baskets.iloc[first:first + CUSTOMERS]
            customer, product = _flat(some)
            line = np.minimum(np.searchsorted(known, product), len(known) - 1)
            shared = np.flatnonzero(known[line] == product)
            totals = np.zeros((len(some), width))
            for at in range(0, len(shared), HOLDINGS):
                held = shared[at:at + HOLDINGS]
                who, lines, each = customer[held], line[held], everything
                if each is None:
                    rows, lines = np.unique(lines, return_inverse=True)
                    each = table(rows)
                starts = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
                for a, b in zip(starts, np.append(starts[1:], len(who))):
                    totals[who[a]] += each[lines[a:b]].sum(0)
            own = (product >= low) & (product < low + width)
            totals[customer[own], product[own] - low] = 0
            totals /= np.bincount(customer)[:, None]
            scores = np.floor(totals * 1e9 + 0.50001) / 1e9  # half up, whatever the last bits of a sum
            least = np.partition(scores, -most, axis=1)[:, -most] if most < width else np.zeros(len(some))
            who, best = np.nonzero((scores > 0) & (scores >= least[:, None]))
            found.append(pd.DataFrame({"customer_id": some["customer_id"].to_numpy()[who], "product": best + low, "score": scores[who, best]}))
        return pd.concat(found[1:])
    return run


def product_recommendations(df: DataFrame, most: int = 10) -> DataFrame:
    """Up to ``most`` products for each customer that it has not bought, best first.

    A product's score is the share of buyers who also bought it, averaged over
    the products that the customer holds and rounded to 9 decimals; equal scores
    rank by product_id.  Rows without a customer or a product are left out, and
    a customer holds a product once, so work per customer is bounded by the
    catalogue, however many rows it has.  Products are numbered, and a customer's
    are packed into one row.  Scores are summed in blocks of many customers and
    some products, a few customers at a time, and only each block's best leave it.
    """
    named = staged_table(df.where("customer_id is not null and product_id is not null")
                         .select("customer_id", "product_id").distinct(), "customer-products")
    products = staged_table(with_dense_index(named.select("product_id").distinct(), ["product_id"], "product")
                            .select("product_id", F.col("product").cast("int").alias("product")), "product-numbers")
    held = staged_table(named.join(products, "product_id").select("customer_id", "product"), "customer-product-numbers")
    block, width = SCORE_BLOCK
    customers, columns = held.select("customer_id").distinct().count(), max(1, -(-products.count() // width))
    tasks = 3 * df.sparkSession.sparkContext.defaultParallelism
    rows = max(1, -(-customers // block), min(-(-customers // CUSTOMERS), -(-tasks // columns)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    baskets = staged_table(held.groupBy("customer_id").agg(F.collect_list("product").alias("owned")), "baskets")
    left = baskets.select("customer_id", "owned", F.pmod(F.xxhash64("customer_id"), F.lit(rows)).cast("int").alias("row"), every(columns).alias("column"))
    counts = "owned int, products array<int>, both array<bigint>, column int"
    both = left.groupBy("row", "column").applyInPandas(_held_together(width), counts)
    both = both.groupBy("column", F.floor(F.col("owned") / 256).alias("near")).applyInPandas(_added_up(width), counts)
    buyers = held.groupBy(F.col("product").alias("owned")).agg(F.count(F.lit(1)).alias("buyers"))
    right = staged_table(both.join(buyers, "owned"), "product-shares").select("*", every(rows).alias("row"))
    best = (left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
            .applyInPandas(_best_of_block(most, width), "customer_id string, product int, score double"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= most).join(products, "product")
            .select("customer_id", "rank", "product_id", "score"))
