"""Layer schemas, column names and naming rules of the bond-quote lake.

A quote is one row of a daily time series per bond. Its business key is
(Tipo, Data_Vencimento, Data_Base) and its version is dt_update. The same nine
record fields travel through every layer, only their types change:

* source tables: timestamps without zone;
* Bronze (JSON records): dates and version as epoch milliseconds;
* Silver (Parquet): dates as DATE, version as second-precision UTC text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures of a quote, in table order.
PRICE_COLUMNS = ["CompraManha", "VendaManha", "PUCompraManha", "PUVendaManha", "PUBaseManha"]

# The nine record fields, in table order.
RECORD_COLUMNS = PRICE_COLUMNS + ["Data_Vencimento", "Data_Base", "Tipo", "dt_update"]

BUSINESS_KEY = ["Tipo", "Data_Vencimento", "Data_Base"]
VERSION_COLUMN = "dt_update"

# A quote is valid when both of these unit prices are present (NaN counts as present).
REQUIRED_PRICES = ["PUCompraManha", "PUVendaManha"]

# Header of the quote CSV files, in column order, and the table column each maps to.
CSV_HEADER_NAMES = [
    "Tipo Titulo",
    "Data Vencimento",
    "Data Base",
    "Taxa Compra Manha",
    "Taxa Venda Manha",
    "PU Compra Manha",
    "PU Venda Manha",
    "PU Base Manha",
]
CSV_TO_TABLE = {
    "Tipo Titulo": "Tipo",
    "Data Vencimento": "Data_Vencimento",
    "Data Base": "Data_Base",
    "Taxa Compra Manha": "CompraManha",
    "Taxa Venda Manha": "VendaManha",
    "PU Compra Manha": "PUCompraManha",
    "PU Venda Manha": "PUVendaManha",
    "PU Base Manha": "PUBaseManha",
}
CSV_SEPARATOR = ";"
CSV_HEADER_LINE = CSV_SEPARATOR.join(CSV_HEADER_NAMES)
# Column names of scanned CSV text: the header names with blanks as underscores.
CSV_TEXT_COLUMNS = [h.replace(" ", "_") for h in CSV_HEADER_NAMES]
CSV_NUMBER_TEXT_COLUMNS = CSV_TEXT_COLUMNS[3:]
CSV_DATE_TEXT_COLUMNS = CSV_TEXT_COLUMNS[1:3]

# Source tables, their capture topics and their families.
SOURCE_TABLES = ["cotacoes_ipca", "cotacoes_pre"]
TOPIC_PREFIX = "postgres-"
FAMILY_OF_TOPIC = {
    "postgres-cotacoes_ipca": "ipca",
    "postgres-cotacoes_pre": "pre",
}
TOPIC_OF_FAMILY = {f: t for t, f in FAMILY_OF_TOPIC.items()}
FAMILIES = ["ipca", "pre"]

_DOUBLE = T.DoubleType()
_LONG = T.LongType()
_STRING = T.StringType()
_NTZ = T.TimestampNTZType()
_DATE = T.DateType()


def _fields(types: dict[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(n, t, True) for n, t in types.items()]


SOURCE_SCHEMA = T.StructType(
    _fields({c: _DOUBLE for c in PRICE_COLUMNS})
    + _fields({"Data_Vencimento": _NTZ, "Data_Base": _NTZ, "Tipo": _STRING, "dt_update": _NTZ})
)

BRONZE_RECORD_SCHEMA = T.StructType(
    _fields({c: _DOUBLE for c in PRICE_COLUMNS})
    + _fields({"Data_Vencimento": _LONG, "Data_Base": _LONG, "Tipo": _STRING, "dt_update": _LONG})
)

SILVER_SCHEMA = T.StructType(
    [T.StructField("family", _STRING, True)]
    + _fields({c: _DOUBLE for c in PRICE_COLUMNS})
    + _fields({"Data_Vencimento": _DATE, "Data_Base": _DATE, "Tipo": _STRING, "dt_update": _STRING})
)

GOLD_MEASURES = [
    "Media_PUCompraManha",
    "Media_PUVendaManha",
    "Media_TaxaCompra",
    "Min_PUCompra",
    "Max_PUCompra",
    "Total_Registros",
]

# Reproducible version stamps for quotes without a load time: this base instant (epoch ms)
# plus the whole days from the anchor date to the quote date.
DERIVED_STAMP_BASE_MS = 1781136000000
DERIVED_STAMP_ANCHOR = "2026-01-01"

# Record fields of the capture topics that may be added over time.
OPTIONAL_RECORD_FIELDS = {"TaxaBaseManha": _DOUBLE}


def topic_of_table(table: str) -> str:
    return TOPIC_PREFIX + table
