"""Declared column types of the six CRM/ERP extracts and the what-if requests.

Extracts bind by these schemas, never by inference, so a bad file fails fast
and a large load needs no sampling pass.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
          "DOUBLE": DoubleType(), "DATE": DateType(), "TIMESTAMP": TimestampType(),
          "BOOLEAN": BooleanType()}


def columns(spec: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE"`` with the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


CRM_CUST_INFO = columns(
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE")

CRM_PRD_INFO = columns(
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost DOUBLE, prd_line STRING, "
    "prd_start_dt DATE, prd_end_dt DATE")

CRM_SALES_DETAILS = columns(
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
    "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT, "
    "dwh_batch_id BIGINT, dwh_extracted_at TIMESTAMP")

ERP_CUST_AZ12 = columns("cid STRING, bdate DATE, gen STRING")

ERP_LOC_A101 = columns("cid STRING, cntry STRING")

ERP_PX_CAT_G1V2 = columns("id STRING, cat STRING, subcat STRING, maintenance STRING")

CHURN_WHATIF_REQUESTS = columns(
    "request_id BIGINT, received_at TIMESTAMP, recency_days INT, frequency INT, "
    "monetary DOUBLE, avg_order_value DOUBLE, tenure_days INT, age INT, gender STRING, "
    "marital_status STRING, country STRING")

# The six warehouse sources in load order (customers, products, sales, then ERP).
SOURCE_SCHEMAS = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

ALL_SCHEMAS = dict(SOURCE_SCHEMAS, churn_whatif_requests=CHURN_WHATIF_REQUESTS)

# Natural key of each source extract, as delivered.
SOURCE_KEYS = {
    "crm_cust_info": ["cst_id"],
    "crm_prd_info": ["prd_id"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
    "erp_px_cat_g1v2": ["id"],
}
