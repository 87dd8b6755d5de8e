"""Declared schemas of the raw inputs and of the tables the jobs write.

Inputs are always read with these schemas so that a changed upstream file
fails loudly instead of being re-inferred.
"""

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(12, 4)


def struct(*fields):
    """Build a StructType from ``(name, type)`` pairs; every column nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENT_RECORDS = struct(
    ("client_id", BIGINT), ("client_name", STR), ("client_email", STR),
    ("client_phone", STR), ("client_address", STR),
)
CLIENTS = struct(*[(f.name, f.dataType) for f in CLIENT_RECORDS.fields], ("client_address_opt", STR))

INSTRUMENTS = struct(
    ("security_id", BIGINT), ("security_name", STR), ("security_type", STR), ("market", STR),
)

BANK_MOVEMENTS = struct(
    ("client_id", BIGINT), ("transaction_id", BIGINT), ("transaction_date", STR),
    ("transaction_type", STR), ("account_number", STR), ("currency", STR), ("amount", MONEY),
)
BANK_TRANSACTIONS = struct(
    ("client_id", BIGINT), ("transaction_id", BIGINT), ("transaction_date", TS),
    ("transaction_type", STR), ("account_number", STR), ("currency", STR), ("amount", MONEY),
)

TRADES = struct(
    ("client_id", BIGINT), ("security_id", BIGINT), ("transaction_date", STR),
    ("transaction_type", STR), ("quantity", INT), ("currency", STR), ("price", MONEY),
)
SECURITY_TRANSACTIONS = struct(
    ("client_id", BIGINT), ("security_id", BIGINT), ("transaction_date", TS),
    ("transaction_type", STR), ("quantity", INT), ("currency", STR), ("price", MONEY),
)

RATE_FEED = struct(("doc_id", BIGINT), ("landed_at", TS), ("file_name", STR), ("body", STR))

# One entry of the rate document's "Valute" object, keyed by currency code.
RATE_ENTRY = struct(
    ("ID", STR), ("NumCode", STR), ("CharCode", STR), ("Nominal", BIGINT),
    ("Name", STR), ("Value", RATE), ("Previous", RATE),
)
RATE_DOCUMENT = struct(
    ("Date", STR), ("Valute", T.MapType(STR, RATE_ENTRY)), ("_corrupt", STR),
)
RATE_HISTORY = struct(
    ("char_code", STR), ("id", STR), ("name", STR), ("nominal", BIGINT), ("num_code", STR),
    ("previous", RATE), ("value", RATE), ("rate_date", DATE),
)

SUPPLIER_COLUMNS = [
    "id", "name", "contact_person", "phone", "email", "postcode",
    "country", "region", "city", "street_address",
]
SUPPLIERS = struct(*[(c, BIGINT if c == "id" else STR) for c in SUPPLIER_COLUMNS], ("last_update", TS))
SUPPLIER_SNAPSHOTS = struct(*[(f.name, f.dataType) for f in SUPPLIERS.fields], ("snapshot_at", TS))

PRODUCT_COLUMNS = ["id", "supplier_id", "name", "price", "quantity", "last_update"]
PRODUCTS = struct(
    ("id", BIGINT), ("supplier_id", BIGINT), ("name", STR), ("price", DBL),
    ("quantity", INT), ("last_update", TS),
)
PRODUCT_SNAPSHOTS = struct(*[(f.name, f.dataType) for f in PRODUCTS.fields], ("snapshot_at", TS))

PRODUCT_EDITS = struct(
    ("edit_id", BIGINT), ("requested_at", TS), ("action", STR), ("product_id", BIGINT),
    ("supplier_id", BIGINT), ("product_name", STR), ("price", DBL), ("quantity", INT),
)

SUPPLIER_DIMENSION = struct(
    *[(c, BIGINT if c == "id" else STR) for c in SUPPLIER_COLUMNS],
    ("date_effective_from", TS), ("date_effective_to", TS), ("is_active", BOOL), ("hash", STR),
)

LOAD_LOG = struct(("table_name", STR), ("update_dt", TS))
SUPPLIER_KEY_MAP = struct(("supplier_sk", BIGINT), ("supplier_nk", BIGINT))
PRODUCT_KEY_MAP = struct(("product_sk", BIGINT), ("product_nk", BIGINT))

# Declared raw inputs by table name, used by the readers.
INPUTS = {
    "client_records": CLIENT_RECORDS,
    "instruments": INSTRUMENTS,
    "bank_movements": BANK_MOVEMENTS,
    "trades": TRADES,
    "rate_feed": RATE_FEED,
    "supplier_snapshots": SUPPLIER_SNAPSHOTS,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "product_edits": PRODUCT_EDITS,
}
