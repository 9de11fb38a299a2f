"""Extract schemas. The extracts come from text files, so every column is nullable."""

Columns = dict[str, str]

EXTRACT_SCHEMAS: dict[str, Columns] = {
    "point_postings": {
        "member_id": "bigint",
        "points": "bigint",
        "source_id": "bigint",
        "point_type_id": "int",
        "point_ts": "timestamp_ntz",
        "description": "string",
        "load_date": "date",
    },
    "account_balance": {"member_id": "bigint", "points_balance": "bigint"},
    "enrollment": {
        "member_id": "bigint",
        "account_close_key": "int",
        "is_bns": "boolean",
        "is_vcl": "boolean",
        "is_prepaid": "boolean",
    },
    "member_attributes": {
        "member_id": "bigint",
        "is_active": "boolean",
        "opens_email": "boolean",
        "redemption_ytd": "int",
        "redemption_ptd": "int",
    },
    "customer_detail": {
        "member_id": "bigint",
        "member_name": "string",
        "segment": "string",
        "city": "string",
        "service_note": "string",
    },
    "quality_activity": {
        "member_id": "bigint",
        "activity_period": "int",
        "is_quality": "boolean",
        "is_marketable": "boolean",
        "is_reachable": "boolean",
        "has_activity": "boolean",
    },
    "partner_locations": {
        "row_order": "bigint",
        "location_code": "bigint",
        "brand_code": "string",
        "location_name": "string",
        "city": "string",
    },
    "merchant_rules": {
        "rule_order": "bigint",
        "rule_kind": "string",
        "find_regex": "string",
        "replacement": "string",
    },
    "rating_triplets": {"user_id": "bigint", "item_id": "bigint", "rating": "double"},
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "extract_name": "string",
        "line_text": "string",
    },
}

# Columns of a delivered postings file, in file order.
DELIVERED_POSTING_COLUMNS: Columns = {
    "member_id": "bigint",
    "points": "bigint",
    "source_id": "bigint",
    "point_type_id": "int",
    "description": "string",
    "point_ts": "timestamp_ntz",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())
