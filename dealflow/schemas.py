"""Schemas of the two warehouse tables, in their source column order."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the deals dimension table, in warehouse order.
DEALS_DDL = (
    "id bigint, deal_created_at string, short_title string, offer_starts_at string, "
    "offer_ends_at string, aasm_state string, type string, merchant_id bigint, "
    "merchant_name string, city_id int, country_id int, expires_on string, "
    "merchant_primary_zip int, category string, revenue_at_offer_end double, "
    "purchasers int, coupons int, avg_price double, min_option_price double, "
    "max_option_price double, coupon_capacity int, lat_long_array array<string>, "
    "is_national_deal boolean, national int, num_cities int, parent_category_id int, "
    "sub_category_id int, run_type string, image_url string, cloned_from bigint"
)

# Columns of the purchases fact table, in warehouse order.
PURCHASES_DDL = (
    "purchase_id bigint, purchase_time string, purchase_day string, purchase_month string, "
    "charged_at string, person_id bigint, deal_id bigint, purchase_ref string, city_id int, "
    "aasm_state string, referring_purchase_id bigint, referring_user_id bigint, "
    "purchase_country_id int, deal_country_id int, deal_country_name string, "
    "deal_country_currency_code string, latitude float, longitude float, discount float, "
    "deal_type string, promo_code string, promo_code_discount double, redeemed_count int, "
    "charge_failed int, coupons int, gift_coupons int, revenue_at_offer_end double, "
    "net_revenue_at_offer_end double, revenue_at_offer_end_usd double, indirect_purchase int"
)

# Published results.
KMEANS_CATEGORY_DDL = (
    "job_id int, cluster_centers string, number_of_runs int, max_iterations int, "
    "clusters int, created_at timestamp, created_by string"
)
USER_REC_DDL = (
    "user_id int, deal_id int, rating_num double, created_at timestamp, created_by string"
)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType(), True),
}


def struct_of(ddl: str) -> T.StructType:
    """A StructType (every field nullable) from a ``name type, ...`` column list
    using the simple types of the warehouse tables."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DEALS = struct_of(DEALS_DDL)
PURCHASES = struct_of(PURCHASES_DDL)
KMEANS_CATEGORY = struct_of(KMEANS_CATEGORY_DDL)
USER_REC = struct_of(USER_REC_DDL)
