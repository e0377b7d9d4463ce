"""Catalog feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import catalogs as ops
from wardflow.sources.tables import Tables


def feed_department(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_department(Tables(spark, base_dir).departments, code)


def feed_employee(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_employee(Tables(spark, base_dir).staff, code)


def feed_storehouse(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_storehouse(Tables(spark, base_dir).departments, code)


def feed_bed(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_bed(Tables(spark, base_dir).beds, code)


def feed_service_type(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_service_type(Tables(spark, base_dir).services, code)


def feed_service(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_service(Tables(spark, base_dir).services, code)


def feed_drug(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    return ops.feed_drug(Tables(spark, base_dir).stock_lots, code)


def feed_icd(spark: SparkSession, base_dir: str, code: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.feed_icd(t.stays, t.treatments, code)


def feed_address_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.feed_address_catalogs(Tables(spark, base_dir).patients)


def feed_minor_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.feed_minor_catalogs(t.patients, t.stays)


FEED_DEPARTMENT_SQL = """
SELECT dept_id AS "DepartmentCode", COALESCE(name, '') AS "DepartmentName",
       CASE pharmacy_kind WHEN 3 THEN 'OEXM' WHEN 4 THEN 'INUN' WHEN 5 THEN 'PACL' ELSE 'FUDE' END
         AS "DepartmentType",
       COALESCE(deleted, 0) = 0 AS "Active"
FROM departments WHERE kind = 1
"""

FEED_EMPLOYEE_SQL = """
SELECT staff_id AS "EmployeeCode", family_name || ' ' || given_name AS "EmployeeName",
       CAST(CASE WHEN sex = 1 THEN 1 WHEN sex = 0 THEN 2 ELSE 3 END AS INTEGER) AS "Sex",
       NULLIF(phone, '') AS "Phone", NULLIF(email, '') AS "Email", dept_id AS "DepartmentCode",
       COALESCE(status = '1', false) AS "Active", licence_no AS "CoPCode"
FROM staff
"""

FEED_STOREHOUSE_SQL = """
SELECT dept_id AS "StoreCode", name AS "StoreName",
       CAST(CASE WHEN inpatient_store IS NOT NULL AND inpatient_store <> 1 THEN 1 ELSE 0 END AS INTEGER)
         AS "IsOutPatient",
       COALESCE(pharmacy_kind = 1, false) AS "IsHI", COALESCE(deleted = 1, false) AS "IsBlocked"
FROM departments WHERE kind = 2
"""

FEED_BED_SQL = """
SELECT bed_id AS "BedCode", dept_id AS "RoomNo", name AS "BedName", 'G' AS "BedType",
       COALESCE(blocked, 0) <> 0 AS "IsBlocked"
FROM (SELECT *, row_number() OVER (PARTITION BY bed_id, dept_id
                                   ORDER BY name ASC, blocked ASC NULLS FIRST) AS rn
      FROM beds)
WHERE rn = 1
"""

FEED_SERVICE_TYPE_SQL = """
SELECT type_id AS "ServiceTypeCode",
       CASE WHEN type_id = 'MU' THEN 'MAU' WHEN type_id IN ('PT', 'TT') THEN 'PTTT'
            WHEN type_id = 'XN' THEN 'XN' WHEN type_id = 'OX' THEN 'OXY'
            WHEN type_id = 'HA' THEN 'CDHA' WHEN type_id = 'CN' THEN 'TDCN' ELSE '' END
         AS "V_ServiceKind"
FROM (SELECT DISTINCT type_id FROM services)
"""

FEED_SERVICE_SQL = """
SELECT service_id AS "ServiceCode", name AS "ServiceName", type_id AS "ServiceTypeCode",
       parent_id AS "ParentCode",
       NOT COALESCE(usable = 1 AND approved = 1, false) AS "IsBlocked",
       COALESCE(needs_result = 1, false) AS "IsResultRequired",
       COALESCE(insured_price > 0, false) AS "IsHI"
FROM services
"""


def catalog_feeds(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Every catalog feed the full sync sends, by catalog name."""
    t = Tables(spark, base_dir)
    return {
        "department": ops.feed_department(t.departments),
        "employee": ops.feed_employee(t.staff),
        "storehouse": ops.feed_storehouse(t.departments),
        "bed": ops.feed_bed(t.beds),
        "service_type": ops.feed_service_type(t.services),
        "service": ops.feed_service(t.services),
    }


def catalog_batches(spark: SparkSession, base_dir: str, size: int = ops.BATCH_SIZE) -> DataFrame:
    return ops.catalog_batches(catalog_feeds(spark, base_dir), size)
