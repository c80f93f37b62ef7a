"""Flight-connection risk at a hub airport, built on Spark DataFrames.

The package turns monthly flight-record extracts into bronze, silver and gold
layers, pairs each operated arrival at the hub with the same carrier's onward
departures inside a time band, grades each pair by how tight it is, and
publishes dimensions and reports around that fact.
"""

from hubrisk.rules import ConnectionRules

__all__ = ["ConnectionRules"]
__version__ = "0.1.0"
