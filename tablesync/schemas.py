"""Declared schemas of the operational source tables and of the six feeds.

Sources are read with these schemas, never inferred, so a changed column type
fails the read instead of silently changing a comparison. Every field is
nullable: operational tables carry NULLs in any column.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "double": T.DoubleType(),
}
_COLUMN = re.compile(r"\s*(\w+)\s+(\w+(?:\(\d+,\s*\d+\))?)\s*(?:,|$)")


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[name]


def schema_of(spec: str) -> T.StructType:
    """A nullable schema from ``"name type, ..."`` (no session needed, unlike ``fromDDL``)."""
    return T.StructType([T.StructField(n, _type(t), True) for n, t in _COLUMN.findall(spec)])


_schema = schema_of


# Source tables, columns in stored order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "crm_customer": _schema(
        "cust_record_id bigint, customer_id string, customer_name string, customer_address string"),
    "customer_link": _schema(
        "link_record_id bigint, cust_record_id bigint, link_id string, link_name string, "
        "location_name string, service_id int, otc decimal(12,2), mrc decimal(12,2)"),
    "link_service": _schema(
        "link_record_id bigint, location_type int, address string, contact_person_name string, "
        "contact_no string"),
    "equipment": _schema(
        "link_record_id bigint, item_code string, quantity int, location_type int"),
    "employment": _schema(
        "employee_id bigint, full_name string, mobile_no string, official_email string, "
        "location_id int, func_designation_id int"),
    "office_location": _schema("location_id int, location_name string"),
    "designation": _schema("designation_id int, designation_name string"),
    "billing_customer": _schema(
        "customer_id string, customer_name string, address string, mobile string, email string, "
        "is_without_onu boolean"),
    "billing_customer_feed": _schema(
        "cycle_ts timestamp, loaded_at timestamp, customer_id string, customer_name string, "
        "address string, mobile string, email string, is_without_onu boolean"),
    "corp_client": _schema(
        "customer_id string, company_name string, contact_person string, mobile string, "
        "email string, status int"),
    "corp_client_service": _schema(
        "customer_id string, circuit_id string, company_branch string, setup_address string"),
    "inv_customer_link": _schema(
        "location_name string, link_id string, customer_id string, customer_name string, "
        "link_name string, customer_address string, contact string"),
}

# Tables the inventory side keeps: the survey target, the log of sync runs, the reads of stored versions,
# and the changes that the sources report (removed billing accounts, new states of corporate clients).
INVENTORY_SCHEMAS: dict[str, T.StructType] = {
    "inv_survey": _schema(
        "link_name string, item_code string, link_record_id bigint, link_id string, "
        "otc decimal(12,2), mrc decimal(12,2), quantity int, location_type int, address string"),
    "sync_cycle_log": _schema(
        "target_id bigint, version bigint, cycle_ts timestamp, started_at timestamp, "
        "ended_at timestamp, outcome string, size_bytes bigint"),
    "target_read": _schema(
        "target_id bigint, version bigint, reader string, opened_at timestamp, closed_at timestamp"),
    "source_change": _schema(
        "change_no bigint, source_table string, changed_at timestamp, loaded_at timestamp, customer_id string, "
        "company_name string, contact_person string, mobile string, email string, status int"),
}

# Feed layouts: extract, staging snapshot and target share one schema.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "customer_links": _schema(
        "location_name string, link_id string, customer_id string, customer_name string, "
        "link_name string, customer_address string, contact string"),
    "employees": _schema(
        "employee_id bigint, full_name string, mobile_no string, official_email string, "
        "location_name string, designation_name string"),
    "billing_customers": _schema(
        "customer_id string, customer_name string, address string, mobile string, email string, "
        "is_without_onu boolean"),
    "survey": _schema(
        "link_name string, item_code string, link_record_id bigint, link_id string, "
        "otc decimal(12,2), mrc decimal(12,2), quantity int, location_type int, address string"),
    "corporate_customers": _schema(
        "company_id string, company_name string, contact_person string, contact_phone string, "
        "contact_email string, status int"),
    "corporate_circuits": _schema(
        "company_id string, circuit_id string, location_name string, address string"),
    "users": _schema("employee_id bigint, full_name string, official_email string"),
}

# Column order of the corporate circuit target, which leads with its key.
CORPORATE_CIRCUIT_TARGET = _schema(
    "circuit_id string, company_id string, location_name string, address string")

# Audit table written by every sync run.
AUDIT_SCHEMA = _schema(
    "feed string, extracted bigint, updated bigint, inserted bigint, kept bigint, "
    "target_rows bigint, status string")
