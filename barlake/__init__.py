"""barlake: daily market-data analytics on Spark DataFrames.

Versioned price logs are cleaned to one current bar per (date, ticker),
trailing-window signals and cross-sectional ranks are derived per bar,
marts and slowly changing dimensions are maintained incrementally, data
quality is checked, and each day's notable instruments are screened into
a digest.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's built-in expressions so Catalyst plans it end to end.
"""

__version__ = "0.1.0"
