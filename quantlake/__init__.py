"""quantlake: market-data analytics on Spark.

Three families of jobs, all written as lazy DataFrame transformations:

* ticks: time bars, trade classification and liquidity flow per price level
  from equity trade and quote ticks;
* futures: continuous contract series chained by nearest expiry or by open
  interest, with roll calendars and back-adjusted prices;
* auctions: parsing, validation and versioned append-only storage of
  Treasury-style auction feed responses.

``quantlake.plans`` holds the entry points that read tables from a folder and
run one job; ``quantlake.operators`` holds the transformations themselves.
"""

__version__ = "0.1.0"
