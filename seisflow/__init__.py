"""Seismic and tsunami analytics on Spark.

The package turns raw earthquake catalogues, plate outlines and a tsunami message
feed into located events, plate borders, batch reports and minute-window stream
reports. Every function takes and returns DataFrames; nothing runs at import time.
"""

__version__ = "0.1.0"
