"""shoplake: an order-data lakehouse built on PySpark.

Raw marketplace feeds (CSV landing files and an order topic) flow through three
layers: bronze (raw text plus lineage), silver (typed, checked, one current row
per key) and gold (delivered-revenue reports).  Everything is expressed with the
DataFrame and Structured Streaming APIs so that Catalyst plans the work.
"""

__version__ = "0.1.0"
