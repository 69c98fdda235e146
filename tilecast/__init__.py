"""tilecast: categorical grid charts as Spark jobs.

Rows of many charts are cleaned, their category values ranked per chart
(by first appearance or by frequency), the top values mapped to a palette
with an "others" bucket for the rest, laid out on a column-major grid and
rendered as SVG/HTML documents. Every step is a DataFrame transformation
built from Spark's own expressions, so one job scales from a single huge
chart to millions of small ones.
"""

__version__ = "0.1.0"
