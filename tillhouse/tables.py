"""Explicit schemas for the warehouse tables. Column types are never inferred."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark SQL type and the constraints validated on load."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a warehouse table.

    `key` must be unique and non-null. `partition` is the partition column; partitions can be overwritten individually.
    A `versioned` table stays readable while it is being overwritten. `amount` is the column summed for total sales.
    With `dated_by`, each partition is subpartitioned by the month of that column, so months can be read individually.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    partition: str | None = None
    versioned: bool = False
    amount: str | None = None
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_ARTICLE_FIELDS = (
    Field("article_id", max_length=20),
    Field("product_code", max_length=20),
    Field("prod_name", max_length=255),
    Field("product_type_no", "int"),
    Field("product_type_name", max_length=255),
    Field("product_group_name", max_length=255),
    Field("graphical_appearance_no", "int"),
    Field("graphical_appearance_name", max_length=255),
    Field("colour_group_code", "int"),
    Field("colour_group_name", max_length=255),
    Field("perceived_colour_value_id", "int"),
    Field("perceived_colour_value_name", max_length=255),
    Field("perceived_colour_master_id", "int"),
    Field("perceived_colour_master_name", max_length=255),
    Field("department_no", "int"),
    Field("department_name", max_length=255),
    Field("index_code", max_length=20),
    Field("index_name", max_length=255),
    Field("index_group_no", "int"),
    Field("index_group_name", max_length=255),
    Field("section_no", "int"),
    Field("section_name", max_length=255),
    Field("garment_group_no", "int"),
    Field("garment_group_name", max_length=255),
    Field("detail_desc"),
)
_CUSTOMER_FIELDS = (
    Field("customer_id", max_length=100),
    Field("fn", max_length=20),
    Field("active", max_length=20),
    Field("club_member_status", max_length=100),
    Field("fashion_news_frequency", max_length=100),
    Field("age", "int"),
    Field("postal_code", max_length=100),
)
LINE_FIELDS = (
    Field("t_dat", "date"),
    Field("customer_id", max_length=100),
    Field("article_id", max_length=20),
    Field("price", "decimal(18,10)"),
    Field("sales_channel_id", "smallint"),
)

ARTICLE_COLUMNS = [field.name for field in _ARTICLE_FIELDS]
CUSTOMER_COLUMNS = [field.name for field in _CUSTOMER_FIELDS]
LINE_COLUMNS = [field.name for field in LINE_FIELDS]
LINEAGE_COLUMNS = ["batch_id", "row_num_in_batch"]

# Maps each integer code column in the article catalogue to its label column.
ARTICLE_CODES = {
    code.name: label.name
    for code, label in zip(_ARTICLE_FIELDS, _ARTICLE_FIELDS[1:])
    if code.type == "int"
}
CUSTOMER_FLAGS = ["fn", "active"]

# Dimension attributes included alongside the measures in the marts and the wide export.
ARTICLE_ATTRIBUTES = [
    "prod_name",
    "product_group_name",
    "product_type_name",
    "colour_group_name",
]
CUSTOMER_ATTRIBUTES = ["age", "club_member_status", "fashion_news_frequency"]

SRC_ORD = Field("src_ord", "bigint")
STREAM_BATCH_ID = Field("batch_id", "bigint")
LINE_COUNT = Field("transaction_count", "bigint")
TOTAL_AMOUNT = Field("total_sales_amount", "decimal(38,2)")
_AVERAGE_AMOUNT = Field("avg_price_amount", "decimal(38,6)")
_CUSTOMER_COUNT = Field("customer_count", "bigint")
_ARTICLE_COUNT = Field("article_count", "bigint")
_MONTH = Field("transaction_ym")
_LOAD_TIME = Field("load_time", "timestamp_ntz")
_RAW_LINE_FIELDS = tuple(Field(name) for name in LINE_COLUMNS)
_FEED_ORIGIN_FIELDS = (
    Field("line_id", "bigint"),
    Field("file_name"),
    Field("closed_at", "timestamp_ntz"),
)

STG_ARTICLES = Table(
    "stg_articles",
    (
        SRC_ORD,
        *(
            Field(field.name, max_length=50) if field.name in ARTICLE_CODES else field
            for field in _ARTICLE_FIELDS
        ),
        _LOAD_TIME,
    ),
)
STG_CUSTOMERS = Table("stg_customers", (SRC_ORD, *_CUSTOMER_FIELDS, _LOAD_TIME))
# Batches committed together share a partition, keyed by the first batch ID.
STG_TRANSACTIONS = Table(
    "stg_transactions",
    (
        *LINE_FIELDS,
        Field("batch_id", "int"),
        Field("row_num_in_batch", "int"),
        _LOAD_TIME,
        Field("first_batch", "int"),
    ),
    partition="first_batch",
    dated_by="t_dat",
)
REJECTED_TRANSACTIONS = Table(
    "rejected_transactions", (SRC_ORD, *_RAW_LINE_FIELDS, Field("reasons"))
)

STG_FEED = Table(
    "stg_feed",
    (*_FEED_ORIGIN_FIELDS, *LINE_FIELDS, Field("delivery")),
    partition="delivery",
    dated_by="t_dat",
)
REJECTED_FEED = Table(
    "rejected_feed",
    (*_FEED_ORIGIN_FIELDS, *_RAW_LINE_FIELDS, Field("reasons"), Field("delivery")),
    partition="delivery",
)
STG_ARRIVALS = Table(
    "stg_arrivals",
    (SRC_ORD, *LINE_FIELDS, STREAM_BATCH_ID),
    partition="batch_id",
    dated_by="t_dat",
)
REJECTED_ARRIVALS = Table(
    "rejected_arrivals",
    (*REJECTED_TRANSACTIONS.fields, STREAM_BATCH_ID),
    partition="batch_id",
)
# Purchases ingested since the last full load. A full load covers the entire history, so it supersedes them.
INCREMENTAL_PURCHASE_TABLES = (STG_FEED, REJECTED_FEED, STG_ARRIVALS, REJECTED_ARRIVALS)

# Source metadata for rows read from CSV. `damage` is null unless the record is malformed.
ORIGIN_COLUMNS = ["file_name", "record_no", "raw_text", "damage"]


def with_origin(table: Table) -> Table:
    """Extend a table definition with `file_name`, `record_no` and, for quarantine tables, `raw_text` (null if unknown)."""
    origin_fields = [
        Field("file_name"),
        Field("record_no", "bigint"),
        *[Field("raw_text")] * ("reasons" in table.columns),
    ]
    return replace(
        table,
        fields=(
            *table.fields,
            *(field for field in origin_fields if field.name not in table.columns),
        ),
    )


DIM_ARTICLES = Table("dim_articles", _ARTICLE_FIELDS, key="article_id", versioned=True)
DIM_CUSTOMERS = Table(
    "dim_customers",
    (*_CUSTOMER_FIELDS, Field("clean_age", "int")),
    key="customer_id",
    versioned=True,
)
# The same physical table, plus the timestamp and source order of the update that produced each row, if any.
DIM_CUSTOMERS_UPDATED = replace(
    DIM_CUSTOMERS,
    fields=(
        *DIM_CUSTOMERS.fields,
        Field("changed_at", "timestamp_ntz"),
        Field("update_ord", "bigint"),
    ),
)
CUSTOMER_HISTORY = Table(
    "customer_history",
    (
        _CUSTOMER_FIELDS[0],
        Field("version_no", "int"),
        *_CUSTOMER_FIELDS[1:],
        Field("valid_from", "timestamp_ntz"),
        Field("valid_to", "timestamp_ntz"),
        Field("is_current", "boolean"),
    ),
    versioned=True,
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    (
        Field("transaction_date", "date", required=True),
        Field("customer_id", max_length=100, required=True),
        Field("article_id", max_length=20, required=True),
        Field("price", "decimal(18,10)", required=True),
        Field("price_amount", "decimal(18,2)"),
        Field("sales_channel_id", "smallint"),
        Field("transaction_year", "int"),
        Field("transaction_month", "int"),
        _MONTH,
    ),
    partition="transaction_ym",
    versioned=True,
    amount="price_amount",
)


def _define_mart_table(name: str, *fields: Field) -> Table:
    return Table(
        name, (_MONTH, *fields), partition="transaction_ym", amount="total_sales_amount"
    )


AGG_SALES_MONTHLY = _define_mart_table(
    "agg_sales_monthly",
    Field("sales_channel_id", "smallint"),
    LINE_COUNT,
    _CUSTOMER_COUNT,
    _ARTICLE_COUNT,
    TOTAL_AMOUNT,
    _AVERAGE_AMOUNT,
)
AGG_ARTICLE_MONTHLY = _define_mart_table(
    "agg_article_monthly",
    Field("article_id"),
    *map(Field, ARTICLE_ATTRIBUTES),
    LINE_COUNT,
    _CUSTOMER_COUNT,
    TOTAL_AMOUNT,
)
AGG_CUSTOMER_MONTHLY = _define_mart_table(
    "agg_customer_monthly",
    Field("customer_id"),
    Field("age", "int"),
    Field("club_member_status"),
    Field("fashion_news_frequency"),
    LINE_COUNT,
    _ARTICLE_COUNT,
    TOTAL_AMOUNT,
    _AVERAGE_AMOUNT,
)

STAGING_TABLES = (STG_ARTICLES, STG_CUSTOMERS, STG_TRANSACTIONS)
STAR_SCHEMA_TABLES = (DIM_ARTICLES, DIM_CUSTOMERS, FACT_TRANSACTIONS)
MART_TABLES = (AGG_SALES_MONTHLY, AGG_ARTICLE_MONTHLY, AGG_CUSTOMER_MONTHLY)
PUBLISHED_TABLES = (*STAR_SCHEMA_TABLES, *MART_TABLES)
