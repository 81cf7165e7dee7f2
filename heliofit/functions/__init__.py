"""Row-level expressions and error metrics.

Sensor value transformations are Spark SQL strings rather than ``Column`` objects. They apply to
dozens of columns at once, and planning one parsed expression per column is several times faster
than building the same expression tree through individual Python calls.
"""
