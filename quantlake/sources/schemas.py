"""Declared schemas of every input and stored table.

Inputs are always read with these schemas, never inferred, so a file with a
missing or renamed column fails at the scan instead of producing wrong types.
"""

from pyspark.sql import types as T

TRADE_TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("cond", T.StringType()),
])

QUOTE_TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("bid_price", T.DoubleType()),
    T.StructField("bid_size", T.LongType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("ask_size", T.LongType()),
])

FUT_CONTRACTS = T.StructType([
    T.StructField("ts_code", T.StringType()),
    T.StructField("fut_code", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("multiplier", T.IntegerType()),
    T.StructField("list_date", T.IntegerType()),
    T.StructField("delist_date", T.IntegerType()),
])

FUT_PRICES = T.StructType([
    T.StructField("ts_code", T.StringType()),
    T.StructField("trade_date", T.IntegerType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("settle", T.DoubleType()),
    T.StructField("vol", T.LongType()),
    T.StructField("oi", T.LongType()),
])

AUCTION_PAYLOADS = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("requested_type", T.StringType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AUCTION_CLOSES = T.StructType([
    T.StructField("cusip", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("close_time", T.TimestampType()),
])

WI_QUOTES = T.StructType([
    T.StructField("quote_id", T.LongType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("quote_time", T.TimestampType()),
    T.StructField("wi_yield", T.DoubleType()),
])

# Stored results table: one row per auction record of a results response.
AUCTIONED_TABLE = T.StructType([
    T.StructField("version", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("reopening", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("issueDate", T.TimestampType()),
    T.StructField("highYield", T.DoubleType()),
    T.StructField("highDiscountMargin", T.DoubleType()),
    T.StructField("interestRate", T.DoubleType()),
    T.StructField("highPrice", T.DoubleType()),
    T.StructField("blob", T.StringType()),
])

# Stored calendar table: one row per announced, not yet held auction.
UPCOMING_TABLE = T.StructType([
    T.StructField("version", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("reopening", T.StringType()),
    T.StructField("cusip", T.StringType()),
    T.StructField("offeringAmount", T.StringType()),
    T.StructField("announcementDate", T.TimestampType()),
    T.StructField("auctionDate", T.TimestampType()),
    T.StructField("issueDate", T.TimestampType()),
    T.StructField("blob", T.StringType()),
])

# Fields taken from each auction record, all read as text first.
AUCTION_RECORD_FIELDS = [
    "type", "term", "reopening", "cusip", "issueDate", "announcementDate",
    "auctionDate", "offeringAmount", "highYield", "highDiscountMargin",
    "interestRate", "highPrice",
]
