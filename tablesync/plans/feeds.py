"""The six sync feeds: how each extract is built and how it is merged.

An extract is a lazy DataFrame over the source tables; nothing is collected.
Text is copied exactly: padding, case and length stay as stored, because
cleansing belongs to the merge's written values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.keys import KeyCompare
from tablesync.functions.text import contact_line, cut_text, link_label, trim_spaces
from tablesync.operators.filters import (
    CORPORATE_CUSTOMER_COLUMNS,
    active_only,
    exclude_ids,
    project_rename,
)
from tablesync.operators.joins import (
    join_all_sites,
    join_existing_link,
    join_site_for_service,
    lookup,
)
from tablesync.operators.upsert import MergeSpec, same_name_assignments
from tablesync.schemas import CORPORATE_CIRCUIT_TARGET, FEED_SCHEMAS
from tablesync.sources.tables import Sources

# Services whose inventory address is the customer's own address, not a site's.
CUSTOMER_ADDRESS_SERVICES = (16, 3)


def address_source(service_id) -> F.Column:
    """``'customer'`` for services 16 and 3, else ``'site'`` (NULL service included)."""
    return (F.when(service_id.isin(*CUSTOMER_ADDRESS_SERVICES), F.lit("customer"))
            .otherwise(F.lit("site")))


def extract_customer_links(links: DataFrame, customers: DataFrame, sites: DataFrame) -> DataFrame:
    """Every link with its customer and the site its service needs.

    A link whose customer is missing keeps NULL customer fields; a link with no
    matching site gives one row with NULL site fields; each matching site gives
    a row. The address is the customer's for services 16 and 3 and the site's
    otherwise, with no fallback when the chosen one is NULL.
    """
    cust = customers.select(F.col("cust_record_id").alias("__cust"), "customer_id",
                            "customer_name", "customer_address")
    from_customer = F.col("service_id").isin(*CUSTOMER_ADDRESS_SERVICES)
    # Most links take their site's address, so the customer's isn't carried through the next join for them.
    with_customer = links.join(cust, links["cust_record_id"] == cust["__cust"], "left").withColumn(
        "customer_address", F.when(from_customer, F.col("customer_address")))
    with_site = join_site_for_service(with_customer, sites,
                                      ["address", "contact_person_name", "contact_no"])
    return with_site.select(
        "location_name", "link_id", "customer_id", "customer_name",
        link_label(F.col("link_name"), F.col("link_id")).alias("link_name"),
        F.when(from_customer, F.col("customer_address"))
         .otherwise(F.col("site_address")).alias("customer_address"),
        contact_line(F.col("site_contact_person_name"), F.col("site_contact_no")).alias("contact"),
    )


def staff_with_lookups(employment: DataFrame, offices: DataFrame,
                       designations: DataFrame) -> DataFrame:
    """Every staff record with its office name and functional designation name."""
    with_office = lookup(employment, offices, "location_id", "location_id",
                         {"location_name": "location_name"})
    return lookup(with_office, designations, "func_designation_id", "designation_id",
                  {"designation_name": "designation_name"})


def extract_employees(employment: DataFrame, offices: DataFrame, designations: DataFrame) -> DataFrame:
    """Staff except system accounts (and NULL ids), with office and designation names."""
    staff = staff_with_lookups(exclude_ids(employment), offices, designations)
    return staff.select(*FEED_SCHEMAS["employees"].names)


def extract_billing_customers(billing: DataFrame) -> DataFrame:
    """The billing customer master's six columns, unchanged."""
    return billing.select(*FEED_SCHEMAS["billing_customers"].names)


def extract_survey(equipment: DataFrame, links: DataFrame, sites: DataFrame) -> DataFrame:
    """Equipment on existing links, once per site of the link (or once with no site).

    Nothing is deduplicated: repeated equipment or site rows multiply. The
    location type is the equipment's, the address the site's.
    """
    on_link = join_existing_link(equipment, links, ["link_name", "link_id", "otc", "mrc"])
    with_sites = join_all_sites(on_link, sites, ["address"])
    return with_sites.select(
        F.col("link_link_name").alias("link_name"), "item_code", "link_record_id",
        F.col("link_link_id").alias("link_id"), F.col("link_otc").alias("otc"),
        F.col("link_mrc").alias("mrc"), "quantity", "location_type",
        F.col("site_address").alias("address"),
    )


def extract_corporate_customers(clients: DataFrame) -> DataFrame:
    """Active corporate clients in the corporate-customer layout, values as stored."""
    return project_rename(active_only(clients), CORPORATE_CUSTOMER_COLUMNS)


def extract_corporate_circuits(services: DataFrame, clients: DataFrame) -> DataFrame:
    """Circuits whose client id equals, character for character, an active client's id."""
    active_ids = active_only(clients).select("customer_id")
    kept = services.join(active_ids, "customer_id", "left_semi")
    return kept.select(F.col("customer_id").alias("company_id"), "circuit_id",
                       F.col("company_branch").alias("location_name"),
                       F.col("setup_address").alias("address"))


def build_extract(feed: str, src: Sources) -> DataFrame:
    """The extract of ``feed`` over the given sources."""
    if feed == "customer_links":
        return extract_customer_links(src["customer_link"], src["crm_customer"], src["link_service"])
    if feed == "employees":
        return extract_employees(src["employment"], src["office_location"], src["designation"])
    if feed == "billing_customers":
        return extract_billing_customers(src["billing_customer"])
    if feed == "survey":
        return extract_survey(src["equipment"], src["customer_link"], src["link_service"])
    if feed == "corporate_customers":
        return extract_corporate_customers(src["corp_client"])
    if feed == "corporate_circuits":
        return extract_corporate_circuits(src["corp_client_service"], src["corp_client"])
    raise KeyError(feed)


FEEDS = ("customer_links", "employees", "billing_customers", "survey",
         "corporate_customers", "corporate_circuits")


def _corporate_customer_values() -> dict[str, F.Column]:
    return {
        "company_id": trim_spaces("company_id"),
        "company_name": cut_text(trim_spaces("company_name")),
        "contact_person": trim_spaces("contact_person"),
        "contact_phone": trim_spaces("contact_phone"),
        "contact_email": trim_spaces("contact_email"),
        "status": F.col("status"),
    }


def _circuit_update() -> dict[str, F.Column]:
    return {
        "company_id": trim_spaces("company_id"),
        "location_name": trim_spaces("location_name"),
        "address": cut_text("address"),
    }


def merge_spec(feed: str, *, dedupe: bool = False, trim_keys: bool = False,
               compare: KeyCompare = KeyCompare.RTRIM) -> MergeSpec:
    """How ``feed`` is merged into its target.

    ``dedupe`` keeps one staged row per key (repairs repeated survey and link
    rows); ``trim_keys`` trims padded source ids before matching (repairs
    corporate ids inserted again on every run).
    """
    source_key = trim_spaces if trim_keys else None
    if feed == "customer_links":
        schema = FEED_SCHEMAS[feed]
        return MergeSpec(schema, [("customer_id", "customer_id"), ("link_id", "link_id")],
                         same_name_assignments(schema), same_name_assignments(schema),
                         compare, source_key, dedupe, feed)
    if feed == "employees":
        schema = FEED_SCHEMAS[feed]
        return MergeSpec(schema, [("employee_id", "employee_id")],
                         same_name_assignments(schema, exclude=["employee_id"]),
                         same_name_assignments(schema), compare, source_key, dedupe, feed)
    if feed in ("billing_customers", "survey"):
        schema = FEED_SCHEMAS[feed]
        key = "customer_id" if feed == "billing_customers" else "link_record_id"
        return MergeSpec(schema, [(key, key)], same_name_assignments(schema),
                         same_name_assignments(schema), compare, source_key, dedupe, feed)
    if feed == "corporate_customers":
        values = _corporate_customer_values()
        return MergeSpec(FEED_SCHEMAS[feed], [("company_id", "company_id")], values, values,
                         compare, source_key, dedupe, feed)
    if feed == "corporate_circuits":
        update = _circuit_update()
        insert = {"circuit_id": trim_spaces("circuit_id"), **update}
        return MergeSpec(CORPORATE_CIRCUIT_TARGET, [("circuit_id", "circuit_id")], update, insert,
                         compare, source_key, dedupe, feed)
    raise KeyError(feed)


def billing_master_spec(compare: KeyCompare = KeyCompare.RTRIM) -> MergeSpec:
    """Newest captured billing state into the billing master: the stored id is kept."""
    schema = FEED_SCHEMAS["billing_customers"]
    return MergeSpec(schema, [("customer_id", "customer_id")],
                     same_name_assignments(schema, exclude=["customer_id"]),
                     same_name_assignments(schema), compare, None, False, "billing_master")
