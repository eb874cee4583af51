"""segmenta: customer segmentation and sales analytics on Spark.

Raw sales files become a bronze table, the bronze table becomes one
recency / frequency / monetary (RFM) row per customer, and customers are
segmented with k-means, mini-batch k-means, Ward clustering and affinity
propagation.  Every step that grows with the data is a Spark job; only
model-sized state (moments, centres, exemplars, bounded samples) reaches the
driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped NumPy steps (block pairs, Ward's last task, affinity blocks)
    run in executor Python processes; pickling the package by value means
    executors need not have it installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
