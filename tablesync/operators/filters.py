"""Row filters and projections of the extracts.

Each is a plain ``where``/``select`` so Catalyst pushes it into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Status code of an active client.
ACTIVE_STATUS = 1
# Employee ids that are system accounts, not staff, and never leave the ERP.
SYSTEM_EMPLOYEE_IDS = (111,)


def active_only(df: DataFrame, status_col: str = "status", active: int = ACTIVE_STATUS) -> DataFrame:
    """Keep rows whose status equals ``active``; NULL and every other value drop."""
    return df.where(F.col(status_col) == F.lit(active))


def exclude_ids(df: DataFrame, id_col: str = "employee_id",
                ids: Iterable[int] = SYSTEM_EMPLOYEE_IDS) -> DataFrame:
    """Drop the listed ids; as with SQL ``id != x``, NULL ids drop too."""
    return df.where(~F.col(id_col).isin(list(ids)))


def project_rename(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``source -> output`` columns in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


# Corporate client columns in the corporate-customer feed layout.
CORPORATE_CUSTOMER_COLUMNS = {
    "customer_id": "company_id",
    "company_name": "company_name",
    "contact_person": "contact_person",
    "mobile": "contact_phone",
    "email": "contact_email",
    "status": "status",
}
