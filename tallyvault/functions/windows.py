"""Window specifications shared by the operators."""

from pyspark.sql import Column, Window, WindowSpec


def customer_window(*order_by: Column | str) -> WindowSpec:
    """Build an ordered window per customer. Each runs in one task, so aggregate by date first."""
    return Window.partitionBy("customer_id").orderBy(*order_by)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
