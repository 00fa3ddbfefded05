"""Schemas of the raw feeds. Timestamps without a time zone are UTC."""

# Sequence number within the feed (higher is later) and arrival time.
ENVELOPE = "seq bigint, recv_time timestamp_ntz"

ORDER = (
    "id bigint, province_id bigint, order_status string, user_id bigint, final_total_amount double, "
    "benefit_reduce_amount double, original_total_amount double, feight_fee double, "
    "expire_time string, create_time string, operate_time string"
)
ORDER_LINE = "id bigint, order_id bigint, sku_id bigint, order_price double, sku_num bigint, sku_name string, create_time string"
USER = "id bigint, user_level string, birthday string, gender string"
SKU = "id bigint, spu_id bigint, price string, sku_name string, tm_id bigint, category3_id bigint, create_time string"
SPU = "id bigint, spu_name string"
BASE = "source_table string, id bigint, name string, region_id bigint, area_code string, category2_id bigint"

# Feeds with one typed record per message.
RECORD_FEEDS = {
    "order_info": ORDER,
    "order_detail": ORDER_LINE,
    "user_info": USER,
    "sku_info": SKU,
    "spu_info": SPU,
    "base_info": BASE,
}
# Feeds of raw JSON messages, which may be malformed.
MESSAGE_FEEDS = ("maxwell_log", "canal_log", "app_log")

# The three small dimensions that share the feed ``base_info``.
PROVINCE_SOURCE = "base_province"
CATEGORY_SOURCE = "base_category3"
TRADEMARK_SOURCE = "base_trademark"

SCHEMAS = {
    **{name: f"{ENVELOPE}, {record_ddl}" for name, record_ddl in RECORD_FEEDS.items()},
    **{
        name: f"{ENVELOPE}, message string" for name in (*MESSAGE_FEEDS, "campaign_log")
    },
    "behavior_log": "line_id bigint, recv_time timestamp_ntz, line string",
    "activity_log": "line_no bigint, line string, file_day date",
    "ip_ranges": "ip_start bigint, ip_end bigint, region_name string",
    "device_reviews": "review_id bigint, mid string, review_time timestamp_ntz, verdict string",
}


def parse_column_types(schema_ddl: str) -> dict[str, str]:
    """The type of each name in a list of columns of simple types, such as ``id bigint, name string``."""
    return dict(column_def.split() for column_def in schema_ddl.split(","))


def column_names(schema_ddl: str) -> list[str]:
    return list(parse_column_types(schema_ddl))


def get_source_tables(feed: str) -> tuple[str, ...]:
    """Return the database tables whose changes make up a feed of typed records."""
    return (
        (PROVINCE_SOURCE, CATEGORY_SOURCE, TRADEMARK_SOURCE)
        if feed == "base_info"
        else (feed,)
    )
