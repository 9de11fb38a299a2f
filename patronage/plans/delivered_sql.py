"""DuckDB reference for delivery ratings: the standard queries over tables with new deliveries."""

from patronage.plans.brands_sql import BRAND_RATINGS
from patronage.plans.compose_sql import with_ctes
from patronage.plans.files_sql import CSV_SCAN, FILE_ORDER_KEEP_FIRST
from patronage.plans.merchants_sql import MERCHANT_RATINGS

_BRAND_AND_MERCHANT_RATINGS = with_ctes(
    f"""
    SELECT 'brand' AS rating_set, * RENAME (brand_code AS item_name) FROM ({BRAND_RATINGS})
    UNION ALL SELECT 'merchant', * FROM ({MERCHANT_RATINGS})
    """,
    point_postings="FROM all_postings",
    partner_locations="FROM all_locations",
    member_attributes="FROM flagged_active",
)

DELIVERY_RATINGS = with_ctes(
    _BRAND_AND_MERCHANT_RATINGS,
    all_postings=f"FROM point_postings UNION ALL BY NAME FROM ({CSV_SCAN})",
    listed=FILE_ORDER_KEEP_FIRST,
    all_locations="""
        SELECT 0 AS row_order, location_code, brand_code FROM listed
        UNION ALL BY NAME FROM partner_locations ANTI JOIN listed USING (location_code)
    """,
    flagged_active="FROM member_attributes WHERE is_active",
)
